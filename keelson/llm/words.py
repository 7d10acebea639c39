"""Words and word n-grams of Arrow text batches, read with numpy.

A batch is handled in pieces of a few megabytes, so memory follows the piece and the longest
single text, not the batch. Every word gets a 64-bit hash of its bytes; equal words have equal
hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_folded = np.arange(256)
_folded[65:91] += 32
FOLDED_VALUES = BYTE_VALUES[_folded]

# White space between words: the blank and the control characters from tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False


class _Powers:
    """Powers of the base and of its inverse, extended when a longer piece comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + (PIECE_BYTES >> 2))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


class Piece(NamedTuple):
    """Some consecutive rows of a batch: ``data[bounds[i]:bounds[i + 1]]`` is the UTF-8 text of row
    ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte ranges and hashes of all words of a piece; text ``i`` has words ``of[i]:of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of: np.ndarray


def pieces(text: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``size`` bytes; a null counts as an empty text."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    bounds = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset: text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(text):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        stop = min(stop, len(text))
        yield Piece(row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row])
        row = stop


def read_words(piece: Piece, word_bytes: np.ndarray = SPACED, values: np.ndarray = BYTE_VALUES,
               cuts: np.ndarray | None = None) -> Words:
    """All maximal runs of ``word_bytes`` within each text, cut also before the bytes at ``cuts``, which
    lie inside words. ``values`` gives each byte's share of the hash; ``FOLDED_VALUES`` reads A-Z as
    a-z."""
    data, bounds = piece.data, piece.bounds
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = word_bytes[data]
    opens = inside[:n].copy()
    opens[1:] &= ~inside[: n - 1] if n else False
    closes = inside[:n] & ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[edges] |= inside[edges]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    closes[last] |= inside[last]
    if cuts is not None:
        opens[cuts] = closes[cuts - 1] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers.reach(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:n], dtype=np.uint64, out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(start, end, hashes, np.searchsorted(start, bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, in order; fewer words make one run."""
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    out = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = (out + hashes[i: i + len(out)]) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mix(out)


def ngrams_by_text(words: Words, n: int) -> Iterator[np.ndarray]:
    """``ngrams`` of each text of a piece, computed for the whole piece at once."""
    every = ngrams(words.hash, n) if len(words.hash) >= n else None
    for begin, stop in zip(words.of[:-1].tolist(), words.of[1:].tolist()):
        yield every[begin: stop - n + 1] if stop - begin >= n else ngrams(words.hash[begin:stop], n)


def distinct(h: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    h = np.sort(h)
    return h[np.concatenate(([True], h[1:] != h[:-1]))] if len(h) else h


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
