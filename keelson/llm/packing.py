"""Packing documents into training sequences by powers of two.

A document of ``n`` tokens is cut into full sequences and then into pieces whose lengths are the
binary digits of what is left. Every piece is a sequence of its own, and pieces of equal length form a
bucket that trains as batches of one shape: nothing is padded, and no sequence holds two documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import text_table
from keelson.llm.words import Piece, Words, pieces, read_words

# Word parts that tokenize alike wherever they stand: runs of letters, and runs of ASCII marks without
# the apostrophe, which can belong to a contraction.
_LETTER, _MARK, _OTHER = 1, 2, 8
_kinds = np.full(256, _OTHER, dtype=np.int8)
_kinds[33:127] = _MARK
_kinds[48:58] = _kinds[39] = _OTHER
_kinds[65:91] = _kinds[97:123] = _LETTER


class PartTable:
    """Places of word parts by hash, looked up for whole arrays at once."""

    def __init__(self, max_parts: int) -> None:
        self.mask = np.uint64((4 << max_parts.bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, dtype=np.uint64)
        self.places = np.full(len(self.keys), -1, dtype=np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 for those not held."""
        slot = hashes & self.mask
        at = self.keys[slot]
        out = np.where(at == hashes, self.places[slot], -1)
        left = np.flatnonzero((at != hashes) & (at != 0))
        while len(left):
            slot[left] = (slot[left] + np.uint64(1)) & self.mask
            at = self.keys[slot[left]]
            hit = at == hashes[left]
            out[left[hit]] = self.places[slot[left[hit]]]
            left = left[~hit & (at != 0)]
        return out

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Hold new, distinct hashes."""
        slot, left = hashes & self.mask, np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = hashes[free]
            won = free[self.keys[slot[free]] == hashes[free]]
            self.places[slot[won]] = places[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slot[left] = (slot[left] + np.uint64(1)) & self.mask


class CachedTokenizer:
    """Token ids of whole texts, with each distinct word part tokenized once.

    Meant for tokenizers that drop white space and never join tokens across it. Words are cut where an
    ASCII letter meets an ASCII mark, as such a tokenizer cuts them too. Texts that hold one of the
    tokenizer's added tokens are tokenized whole. Beyond ``max_parts`` the parts are forgotten and
    learned anew, which bounds memory.
    """

    def __init__(self, path: str, max_parts: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # No part holds an added token, so one of them can stand between parts that are tokenized in one go.
        self.between = next(((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special), None)
        self.max_parts = max_parts
        self._clear()

    def _clear(self) -> None:
        self.table = PartTable(self.max_parts)
        self.bounds = np.zeros(1, np.int64)  # part k has ids[bounds[k]:bounds[k + 1]]
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each has."""
        if self.between is None:
            ids = self._encode(parts)
            return np.array([i for x in ids for i in x], dtype=np.uint32), np.array([len(x) for x in ids], dtype=np.int64)
        mark, text = self.between
        lines = [text.join([*parts[i: i + 1024], ""]) for i in range(0, len(parts), 1024)]
        ids = np.concatenate([np.array(x, dtype=np.uint32) for x in self._encode(lines)])
        ends = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(ends, prepend=-1) - 1

    def _places(self, piece: Piece, parts: Words) -> np.ndarray:
        """The place of each part, after learning those that are new."""
        at = self.table.find(parts.hash)
        new = np.flatnonzero(at < 0)
        if len(new):
            hashes, first = np.unique(parts.hash[new], return_index=True)
            first, raw = new[first], piece.data.tobytes()
            ids, sizes = self._encode_parts([raw[a:b].decode() for a, b in zip(parts.start[first].tolist(), parts.end[first].tolist())])
            self.table.add(hashes, np.arange(len(hashes)) + len(self.bounds) - 1)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
            at[new] = self.table.find(parts.hash[new])
        return at

    def encode(self, text: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; a null text counts as empty."""
        for piece in pieces(text):
            if len(self.bounds) > self.max_parts:
                self._clear()
            parts = read_parts(piece)
            at = self._places(piece, parts)
            start = self.bounds[at]
            count = self.bounds[at + 1] - start
            ends = np.concatenate([[0], np.cumsum(count)])
            places = np.repeat(start - ends[:-1], count) + np.arange(ends[-1])
            ids, bounds = self.ids[places], ends[parts.of]
            raw = piece.data.tobytes()
            special = any(t in raw for t in self.added)
            for i in range(len(piece.bounds) - 1):
                own = raw[piece.bounds[i]: piece.bounds[i + 1]] if special else b""
                if any(t in own for t in self.added):
                    yield np.array(self._encode([own.decode()])[0], dtype=np.uint32)
                else:
                    yield ids[bounds[i]: bounds[i + 1]]


def read_parts(piece: Piece) -> Words:
    """Words of a piece, also cut between ASCII letters and ASCII marks."""
    kind = _kinds[piece.data]
    turn = np.flatnonzero(kind[1:] + kind[:-1] == _LETTER + _MARK) + 1
    return read_words(piece, cuts=turn)


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full lengths of ``longest``, then its remaining binary digits from large to small."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


_loaded: dict[str, CachedTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 4096, end_id: int = 2, with_tokens: bool = False) -> DataFrame:
    """Pieces ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` of all documents,
    with their token ids too when ``with_tokens`` is set.

    ``tokenizer`` is the path of a tokenizer file that every executor can read, and ``longest`` a power
    of two. Each document ends in ``end_id``, so null and empty texts make one piece of one token.
    ``sequence_id`` is unique, and ``offset`` is always 0, since each piece fills its sequence. Bucket
    the result by ``length`` for training. Repeated rows are packed each; a null id stays null.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["tokens"] if with_tokens else [])]

    def run(batches):
        coder = _loaded.setdefault(tokenizer, None) or CachedTokenizer(tokenizer)
        _loaded[tokenizer] = coder
        for batch in batches:
            owner, rows, tokens = [], [], []
            for row, ids in enumerate(coder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for length in binary_lengths(len(ids), longest):
                    part = ids[start: start + length]
                    owner.append(row)
                    rows.append((start, length, zlib.crc32(part.tobytes()), len(ids)))
                    if with_tokens:
                        tokens.append(part)
                    start += length
            if rows:
                found = [batch.column(0).take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays(found + ([pa.array(tokens, pa.list_(pa.uint32())).cast(pa.list_(pa.int32()))] if with_tokens else []), names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * with_tokens
    packed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
    return packed.select(*names[:5], F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *names[5:])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of up to 4096 tokens. ``tokenizer_dir`` defaults to the environment
    variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(text_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
