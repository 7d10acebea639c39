"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Both tokenizers cut the same bytes, so an A token and a B token are linked where their byte ranges overlap.
How many documents link a pair of ids tells how far the two vocabularies correspond; distillation between
models of different tokenizers needs such a table.

Pairs are counted by spilling and merging. Each task sorts the pair-document records of a few megabytes of text
by A id, B id and document, splits them by the low bits of the A id, and writes each part as a compressed run
to the shared folder. Runs of one part are merged through a heap, first in groups and then those merged runs,
so a task holds about the square root of their number. A run names each pair once with its documents counted,
so frequent tokens weigh no more than others. The merged order keeps all pairs of an A id together, which gives
each A id's highest count in passing. Counts then go back to every run, where the documents take them up.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import stored, text_table
from keelson.llm.words import pieces

# How the byte-level tokenizer cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN_BYTES = 4 << 20
PARTS = 32
BLOCK = 1 << 14
B_BITS = 20  # a pair is one number: the A id, then the B id in so many bits

MERGED = pa.schema([("part", pa.int64()), ("pairs", pa.binary()), ("counts", pa.binary()), ("best", pa.binary())])
SPILLED = pa.schema([*((name, pa.int64()) for name in ("run", "row", "doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()),
                     ("part", pa.int64()), *((name, pa.binary()) for name in ("pairs", "counts", "rows", "times"))])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as a compressed frame, in the narrowest type that holds them."""
    kind = np.min_scalar_type(int(values.max())) if len(values) else np.dtype(np.uint8)
    return kind.char.encode() + zstandard.compress(values.astype(kind).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), dtype=chr(data[0])).astype(np.int64)


class Vocabulary:
    """The bytes of every token, and its id in decimal with a separator behind it."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.flat[np.repeat(self.first[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class TokenizerPair:
    """Tokenizer A from a file of byte ranks, B from a sentence piece model; both see a blank before the text."""

    def __init__(self, ranks_path: str, model_path: str) -> None:
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.of_a = Vocabulary(tokens)
        self.of_b = Vocabulary([bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                                else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())])
        width = len(str(max(len(tokens), self.b.get_piece_size()))) + 1
        self.marks = np.frombuffer(b"".join(f"{i}{s}".encode().ljust(width, b"\0") for i in range(max(len(tokens), self.b.get_piece_size()))
                                            for s in ",|;"), dtype=np.uint8).reshape(-1, width)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of A and B for each text; none where the text is empty or either loses bytes of it."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, b = np.array(self.a.encode_ordinary(" " + text) if text else [], dtype=np.int64), np.array(b, dtype=np.int64)
            whole = np.frombuffer(f" {text}".encode(), dtype=np.uint8)
            same = text and np.array_equal(self.of_a.bytes_of(a), whole) and np.array_equal(self.of_b.bytes_of(b), whole)
            yield (a, b) if same else None


class Links:
    """All overlapping token pairs of some texts, which stand one behind the other."""

    def __init__(self, coder: TokenizerPair, texts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        a, b = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
        a_end, b_end = np.cumsum(coder.of_a.size[a]), np.cumsum(coder.of_b.size[b])
        ends_a, ends_b = (np.zeros(a_end[-1] + 1, dtype=bool) for _ in range(2))
        ends_a[a_end] = ends_b[b_end] = True
        # Between two neighbouring ends lies one A token and one B token: one link.
        ends = np.flatnonzero(ends_a | ends_b)
        in_a, in_b = ends_a[ends], ends_b[ends]
        self.a, self.b = a[np.cumsum(in_a) - in_a], b[np.cumsum(in_b) - in_b]
        bounds = a_end[np.cumsum([len(t[0]) for t in texts]) - 1]
        self.text = np.searchsorted(bounds, ends)
        self.n_links = np.bincount(self.text, minlength=len(texts))
        self.n_groups = np.bincount(self.text[in_a & in_b], minlength=len(texts))
        self.digests = self._digests(coder, a, b, ends_a[b_end], ends_b[a_end], np.cumsum([len(t[0]) + len(t[1]) for t in texts]))

    @staticmethod
    def _digests(coder, a, b, b_closes, a_closes, stops) -> list[str]:
        """Hashes of the groups as text: per group the A ids, a bar, the B ids, then a semicolon."""
        group_a, group_b = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        before_a = np.concatenate([[0], np.cumsum(np.bincount(group_b))])[group_a]
        before_b = np.cumsum(np.bincount(group_a))[group_b]
        marks = np.empty(len(a) + len(b), dtype=np.int64)
        marks[np.arange(len(a)) + before_a] = a * 3 + a_closes
        marks[np.arange(len(b)) + before_b] = b * 3 + 2 * b_closes
        signs = coder.marks[marks]
        used = signs != 0
        ends = np.cumsum(used.sum(axis=1))[stops - 1]
        line = signs[used].tobytes()
        return [hashlib.sha256(line[start: end - 1]).hexdigest() for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def spill(links: Links, rows: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """One sorted run per part of the A ids: its pairs and how many documents have each, then per pair and
    document the document's row and how often it links the pair."""
    bits = len(rows).bit_length()
    record = np.sort((links.a << B_BITS | links.b) << bits | links.text)
    fresh = np.flatnonzero(np.concatenate([[True], record[1:] != record[:-1]]))
    times = np.diff(np.append(fresh, len(record)))
    pair, row = record[fresh] >> bits, rows[record[fresh] & ((1 << bits) - 1)]
    part = (pair >> B_BITS) % parts
    for p in np.unique(part).tolist():
        own = part == p
        keys, counts = np.unique(pair[own], return_counts=True)
        yield p, packed(np.diff(keys, prepend=0)), packed(counts), packed(row[own]), packed(times[own])


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs of (pairs, counts) as one, counts of equal pairs summed. It comes in stretches that hold
    all pairs of their A ids; the heap knows which block of which run starts next."""
    heap = [(int(keys[0]), run, 0) for run, (keys, _) in enumerate(runs)]
    heapq.heapify(heap)
    held, size = [], 0
    while heap:
        _, run, at = heapq.heappop(heap)
        keys, counts = (column[at: at + BLOCK] for column in runs[run])
        held.append((keys, counts))
        size += len(keys)
        if at + BLOCK < len(runs[run][0]):
            heapq.heappush(heap, (int(runs[run][0][at + BLOCK]), run, at + BLOCK))
        if heap and size < 16 * BLOCK:
            continue
        keys, counts = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[fresh], np.add.reduceat(counts, fresh)
        done = int(np.searchsorted(keys, heap[0][0] >> B_BITS << B_BITS)) if heap else len(keys)
        if done:
            yield keys[:done], counts[:done]
        held, size = [(keys[done:], counts[done:])], len(keys) - done


def merge_group(table: pa.Table) -> pa.Table:
    """Runs of one part as one run, with a mark on each pair that no other pair of its A id outnumbers."""
    runs = [(np.cumsum(unpacked(k)), unpacked(c)) for k, c in zip(table["pairs"].to_pylist(), table["counts"].to_pylist())]
    pairs, counts, best = [], [], []
    for keys, n in merge_runs(runs):
        firsts = np.flatnonzero(np.diff(keys >> B_BITS, prepend=-1))
        top = np.repeat(np.maximum.reduceat(n, firsts), np.diff(np.append(firsts, len(keys))))
        pairs.append(keys)
        counts.append(n)
        best.append(n == top)
    return pa.table({"part": [table["part"][0].as_py()], "pairs": [packed(np.diff(np.concatenate(pairs), prepend=0))],
                     "counts": [packed(np.concatenate(counts))], "best": [packed(np.concatenate(best).astype(np.int64))]}, schema=MERGED)


def take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run and document: the summed counts of its links, and how many are their A id's best."""
    seen = None
    for batch in batches:
        for r in batch.to_pylist():
            if seen != r["part"]:
                seen, keys, counts, best = r["part"], np.cumsum(unpacked(r["all_pairs"])), unpacked(r["all_counts"]), unpacked(r["best"])
            at = np.repeat(np.searchsorted(keys, np.cumsum(unpacked(r["pairs"]))), unpacked(r["counts"]))
            row, times = unpacked(r["rows"]), unpacked(r["times"])
            order = np.argsort(row, kind="stable")
            firsts = np.flatnonzero(np.diff(row[order], prepend=-1))
            sums = [np.add.reduceat((times * c[at])[order], firsts) for c in (counts, best)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(firsts), r["run"])), pa.array(row[order][firsts]), *map(pa.array, sums)],
                                             ["run", "row", "count_sum", "n_best"])


_loaded: dict[tuple[str, str], TokenizerPair] = {}


def link_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                parts: int = PARTS) -> tuple[DataFrame, DataFrame]:
    """Documents with their links, and the corpus-wide table of linked ids.

    The first result has a row per row of ``docs``: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. Groups are cut where tokens of both end at the same byte. A pair's count is the number of
    rows whose text links it; ``n_best`` counts the links whose pair has the highest count of its A id, ties
    included, and ``count_sum`` sums the counts over all links. Texts that are null or empty, or whose
    tokens do not give back their bytes, have no tokens: zeros and an empty hash. Repeated rows count each, and
    a null id stays null.

    The second has ``(part, pairs, counts, best)`` in compressed columns; ``read_counts`` opens it.
    """
    def run(batches):
        key = (ranks_path, model_path)
        coder = _loaded[key] = _loaded.get(key) or TokenizerPair(*key)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch.column(1), RUN_BYTES):
                raw, n = piece.data.tobytes(), len(piece.bounds) - 1
                coded = list(coder.encode([raw[a:b].decode() for a, b in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist())]))
                rows = np.array([i for i, t in enumerate(coded) if t], dtype=np.int64)
                figures, digests = np.zeros((4, n), dtype=np.int64), [""] * n
                if len(rows):
                    links = Links(coder, [t for t in coded if t])
                    figures[:, rows] = [[len(t[0]) for t in coded if t], [len(t[1]) for t in coded if t], links.n_groups, links.n_links]
                    for i, digest in zip(rows.tolist(), links.digests):
                        digests[i] = digest
                    yield from (pa.RecordBatch.from_pylist([dict(zip(("run", "part", "pairs", "counts", "rows", "times"), (number, *r)))], SPILLED)
                                for r in spill(links, rows, parts))
                columns = [pa.array(np.full(n, number)), pa.array(np.arange(n)), batch.column(0).slice(piece.first, n), *map(pa.array, figures), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns + [pa.nulls(n, f.type) for f in list(SPILLED)[len(columns):]], schema=SPILLED)
                number += 1

    spilled = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "run long, row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
             " part long, pairs binary, counts binary, rows binary, times binary"), "token-runs")
    runs = spilled.where("part is not null").select("run", "part", "pairs", "counts", "rows", "times")
    groups = max(1, round(runs.select("run").distinct().count() ** 0.5))
    runs = runs.withColumn("salt", F.pmod(F.xxhash64("run"), F.lit(groups)))
    schema = "part long, pairs binary, counts binary, best binary"
    merged = runs.select("part", "salt", "pairs", "counts").groupBy("part", "salt").applyInArrow(merge_group, schema)
    totals = stored(merged.groupBy("part").applyInArrow(merge_group, schema), "token-pairs")
    everywhere = totals.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("salt"),
                               F.col("pairs").alias("all_pairs"), F.col("counts").alias("all_counts"), "best")
    back = runs.join(everywhere, ["part", "salt"]).mapInArrow(take_back, "run long, row long, count_sum long, n_best long")
    own = spilled.where("part is null").select("run", "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    found = (own.unionByName(back, allowMissingColumns=True).groupBy("run", "row")
             .agg(*(F.max(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                  *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_best", "count_sum")), F.max("groups_sha256").alias("groups_sha256")))
    return found.drop("run", "row"), totals


def read_counts(totals: DataFrame) -> DataFrame:
    """``(a, b, documents, best)``: the linked ids, one pair per row."""
    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                keys = np.cumsum(unpacked(r["pairs"]))
                yield pa.RecordBatch.from_arrays([pa.array(keys >> B_BITS), pa.array(keys & ((1 << B_BITS) - 1)), pa.array(unpacked(r["counts"])),
                                                  pa.array(unpacked(r["best"]) == 1)], ["a", "b", "documents", "best"])

    return totals.mapInArrow(run, "a long, b long, documents long, best boolean")


def document_token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between byte-level and sentence piece tokens in every document. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_tokens(text_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                       os.path.join(folder, "piece_bpe_32k.model"))[0]
