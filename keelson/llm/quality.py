"""Quality rules: does a text's mix of characters and common words look like its language?

Prose spends its characters and its commonest words in steady shares. Lists, symbol noise, shouting
and machine output do not. Each text gets a histogram over character classes and one over common
words, and both are compared with reference histograms of every language in the corpus by
Jensen-Shannon distance. The references are sums over all documents that pass the base rules.
Short texts have no steady shares, so texts under a minimum length are not judged by distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import cut, small, text_table
from keelson.llm.words import Piece, ngrams_by_text, pieces, read_words

# Common words of English, French, German and Spanish.
COMMON_WORDS = {
    "en": "the of and to in is that for it with as was on are by this be at from or an have not which but",
    "fr": "le la les de des du un une et est en que qui dans pour par sur pas au avec il elle ce ne se",
    "de": "der die das und ist in den von zu mit sich auf ein eine einer dem des nicht im an als auch es für wie",
    "es": "el la los las de que y en un una por con para del se no es al lo como su más pero sus este",
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})

# Character classes by the first byte of a character.
BLANK, LOWER, UPPER, DIGIT, SYMBOL, POINT, CONTROL, WIDE, INNER = range(9)
_classes = np.full(256, CONTROL)
_classes[33:127] = POINT
_classes[[32, 9, 10, 11, 12, 13]] = BLANK
_classes[97:123], _classes[65:91], _classes[48:58] = LOWER, UPPER, DIGIT
_classes[[ord(c) for c in "#*$%&|<>"]] = SYMBOL
_classes[128:192], _classes[192:] = INNER, WIDE
CLASSES = INNER  # continuation bytes are no characters of their own

WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _vocabulary_bins() -> tuple[np.ndarray, np.ndarray]:
    """Sorted word hashes and the histogram bin of each; a capital first letter does not matter."""
    forms = [(w, i) for i, w in enumerate(VOCABULARY)] + [(w.capitalize(), i) for i, w in enumerate(VOCABULARY)]
    text = " ".join(w for w, _ in forms)
    piece = next(pieces(pa.array([text])))
    hashes = read_words(piece).hash
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in forms])[order]


def _repeat_words(hashes: np.ndarray, grams: np.ndarray) -> int:
    """Words inside runs of ``WINDOW`` words that occur at least twice."""
    if len(hashes) <= WINDOW:
        return 0
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(grams, twice))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(piece: Piece, hashes: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The five measures, the character histogram and the common-word histogram of each text."""
    rows, words = len(piece.bounds) - 1, read_words(piece)
    row_of = np.repeat(np.arange(rows), np.diff(piece.bounds)) * (CLASSES + 1)
    chars = np.bincount(row_of + _classes[piece.data], minlength=rows * (CLASSES + 1)).reshape(rows, -1)[:, :CLASSES]
    at = np.searchsorted(hashes, words.hash)
    at[at == len(hashes)] = 0
    known = hashes[at] == words.hash
    n_words = np.diff(words.of)
    width = len(VOCABULARY) + 1
    kind = np.where(known, bins[at], len(VOCABULARY))
    common = np.bincount(np.repeat(np.arange(rows), n_words) * width + kind, minlength=rows * width).reshape(rows, width)
    repeats = [_repeat_words(words.hash[a:b], grams) for a, b, grams in zip(words.of[:-1], words.of[1:], ngrams_by_text(words, WINDOW))]
    lines = [_repeated_lines(piece.data[a:b].tobytes()) for a, b in zip(piece.bounds[:-1], piece.bounds[1:])]
    measures = np.stack([n_words, chars[:, BLANK + 1:].sum(axis=1), chars[:, SYMBOL], lines, repeats], axis=1)
    return measures, chars, common


def _js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of counts ``p`` from the same row of ``q``, or
    from its only one."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = q / np.maximum(q.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


def measure_texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """One row per document with the base measures and both histograms."""

    def run(batches):
        hashes, bins = _vocabulary_bins()
        for batch in batches:
            for piece in pieces(batch.column(1)):
                measures, chars, common = _measure(piece, hashes, bins)
                part = batch.slice(piece.first, len(measures))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), *(pa.array(c) for c in measures.T),
                     pa.array(list(chars.astype(np.int64))), pa.array(list(common.astype(np.int32)))],
                    ["doc_id", "lang", *(m.split()[0] for m in MEASURES.split(", ")), "chars", "common"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).mapInArrow(
        run, f"doc_id long, lang string, {MEASURES}, chars array<long>, common array<int>")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                min_words: int = 80, max_char_distance: float = 0.25, max_word_distance: float = 0.28,
                shared_languages: int = 256) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    char_distance, word_distance)`` for every row of ``docs``.

    A text fails the base rules with under 20 words, or with over 30 % of its words in repeated runs
    of eight. Of the others, texts of at least ``min_words`` words are kept if both distances to the
    nearest language are within bounds; shorter ones are kept. Null and empty texts have no words and
    fail. References are learned from the texts of each ``lang`` that pass the base rules; texts are held against
    those of the ``shared_languages`` widest languages and of their own. A null language only keeps a text out of the references. Repeated rows each give a row.
    With no reference at all (no text passes the base rules) distances are 0.
    """
    measured = cut(measure_texts(docs, id_col, text_col, lang_col)
                   .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))
    width = CLASSES + len(VOCABULARY) + 1
    bins = F.concat("chars", F.transform("common", lambda x: x.cast("long")))
    references = cut(measured.where("not base_failed and lang is not null").withColumn("bins", bins).groupBy("lang")
                     .agg(F.count("*").alias("texts"), F.array(*(F.sum(F.col("bins")[i]) for i in range(width))).alias("own")))
    # Every text is held against the widest languages, and a text of another language against its own as well.
    widest = references.orderBy(F.desc("texts"), "lang").limit(shared_languages).collect()
    table = np.array([r.own for r in widest], dtype=float).reshape(-1, width)
    others = references.join(F.broadcast(references.sparkSession.createDataFrame([(r.lang,) for r in widest], "lang string")), "lang", "left_anti")
    others = cut(others.select("lang", "own"))

    def compare(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            chars, common = (np.stack(batch.column(c).to_numpy(zero_copy_only=False)).astype(float) for c in ("chars", "common"))
            rows = [table[i: i + 1] for i in range(len(table))]
            if "own" in batch.schema.names:
                rows.append(np.stack(batch.column("own").to_numpy(zero_copy_only=False)).astype(float))
            near = [np.stack([_js_distance(counts, r[:, part]) for r in rows] or [np.zeros(n)], axis=1)
                    for counts, part in ((chars, slice(CLASSES)), (common, slice(CLASSES, None)))]
            # One language for both: the nearest by the sum.
            best = (near[0] + near[1]).argmin(axis=1)
            found = [x[np.arange(n), best] for x in near]
            yield pa.RecordBatch.from_arrays([*batch.select(out).columns, *(pa.array(x) for x in found)],
                                             [*out, "char_distance", "word_distance"])

    out = ["doc_id", *(m.split()[0] for m in MEASURES.split(", ")), "base_failed"]
    good = f"char_distance <= {max_char_distance} and word_distance <= {max_word_distance}"
    schema = f"doc_id long, {MEASURES}, base_failed boolean, char_distance double, word_distance double"
    if others.isEmpty():
        compared = measured.mapInArrow(compare, schema)
    else:
        compared = (measured.join(small(others.select("lang"), 100_000), "lang", "left_anti").mapInArrow(compare, schema)
                    .union(measured.join(small(others, 10_000), "lang").mapInArrow(compare, schema)))
    return (compared
            .select(*out, F.expr(f"not base_failed and (n_words < {min_words} or ({good}))").alias("kept"),
                    "char_distance", "word_distance"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_texts(text_table(spark, tables_dir, "documents"))
