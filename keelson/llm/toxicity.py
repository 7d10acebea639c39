"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up word weights. A factorization machine also gives each word a short vector, and
the product of two vectors weighs the pair, so that an insult next to a mention of a group counts for
more than both apart. Terms are hashed into a fixed number of bins; a text has each of its bins once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import cut, text_table
from keelson.llm.words import FOLDED_VALUES, pieces, read_words

TERM_BITS = 18

# Terms are runs of letters, digits and bytes beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[48:58] = TERM_BYTES[65:91] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True


class FactorModel(NamedTuple):
    """``column`` maps a term bin to a row of ``weight`` and ``factors``, or to -1 where the bin was
    too rare to learn from. Its size does not depend on the data."""

    column: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray


def _terms(text: pa.Array):
    """First row, bins of all words, and the word range of each text, piece by piece."""
    for piece in pieces(text):
        words = read_words(piece, TERM_BYTES, FOLDED_VALUES)
        yield piece.first, (words.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64), words.of


def fit_factors(rows: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 5, min_steps: int = 600,
                batch: int = 128, rate: float = 0.1, decay: float = 0.02, min_texts: int = 3,
                min_errors: float = 3.0) -> FactorModel:
    """Fit by AdaGrad on the logistic loss. ``rows`` holds the distinct term bins of each text.

    A bin is learned from if at least ``min_texts`` texts have it and chance does not explain its toxic share:
    it is ``min_errors`` standard errors or more off the mean, over all texts or over those that have a bin
    that is telling by itself. So a word counts that says something only next to another. Few texts are gone
    over more often, up to ``min_steps`` steps in all."""
    column = np.full(1 << TERM_BITS, -1, dtype=np.int32)
    bins = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    def telling(texts: np.ndarray) -> np.ndarray:
        """Bins whose number of toxic texts among ``texts`` is far from the expected one, either way."""
        among = texts[of]
        mean = (labels[texts].sum() + 0.5) / (texts.sum() + 1)
        seen = np.bincount(bins[among], minlength=len(column))
        toxic = np.bincount(bins[among], labels[of[among]], minlength=len(column))
        return (seen >= min_texts) & (np.abs(toxic - seen * mean) >= min_errors * np.sqrt(seen * mean * (1 - mean)))

    alone = telling(np.ones(len(rows), dtype=bool))
    beside = np.bincount(of, alone[bins], minlength=len(rows)) > 0
    known = np.flatnonzero(alone | telling(beside))
    column[known] = np.arange(len(known))
    bias = float(np.log(share / (1 - share)))
    rng = np.random.default_rng(7)
    weight, factors = np.zeros(len(known)), rng.normal(0, 0.02, (len(known), rank))
    if 0 < labels.sum() < len(labels) and len(known):
        kept = [(c := column[r])[c >= 0] for r in rows]
        step_w, step_f, step_b = np.full(len(weight), 0.1), np.full(factors.shape, 0.1), 1.0
        for _ in range(max(epochs, -(-min_steps * batch // len(rows)))):
            for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
                sizes = [len(kept[i]) for i in part]
                at, row = np.concatenate([kept[i] for i in part]), np.repeat(np.arange(len(part)), sizes)
                v = factors[at]
                total = np.stack([np.bincount(row, v[:, f], minlength=len(part)) for f in range(rank)], 1)
                own = np.bincount(row, (v**2).sum(axis=1), minlength=len(part))
                score = bias + np.bincount(row, weight[at], minlength=len(part)) + ((total**2).sum(axis=1) - own) / 2
                error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part]
                used, place = np.unique(at, return_inverse=True)
                grad_w = np.bincount(place, error[row], minlength=len(used)) + decay * weight[used]
                slope = error[row, None] * (total[row] - v)
                grad_f = np.stack([np.bincount(place, slope[:, f], minlength=len(used)) for f in range(rank)], 1) + decay * factors[used]
                step_w[used] += grad_w**2
                step_f[used] += grad_f**2
                step_b += error.sum() ** 2
                weight[used] -= rate * grad_w / np.sqrt(step_w[used])
                factors[used] -= rate * grad_f / np.sqrt(step_f[used])
                bias -= rate * float(error.sum()) / np.sqrt(step_b)
    return FactorModel(column, bias, weight.astype(np.float32), factors.astype(np.float32))


def score_terms(model: FactorModel, bins: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Probability of each text, given the bins of all its words and its word range ``of``."""
    n = len(of) - 1
    row, at = np.repeat(np.arange(n), np.diff(of)), model.column[bins]
    pairs = np.unique(np.stack([row[at >= 0], at[at >= 0]]), axis=1)
    row, at = pairs
    score = model.bias + np.bincount(row, model.weight[at], minlength=n)
    for f in range(model.factors.shape[1]):
        v = model.factors[at, f].astype(float)
        score += (np.bincount(row, v, minlength=n) ** 2 - np.bincount(row, v * v, minlength=n)) / 2
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorModel:
    """Learn from the labelled rows of ``docs`` (id, text) with ``labels`` (id, toxic).

    At most about ``max_rows`` texts are used, chosen by a hash of the id; the fit runs in one task
    whose input this bounds. Null texts, labels and ids are left out.
    """
    labels = labels.where("id is not null and toxic is not null").dropDuplicates(["id"])
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where("text is not null").join(F.broadcast(chosen), "id").select("id", "text", "toxic")

    def read(batches):
        for batch in batches:
            bins = [row for _, found, of in _terms(batch.column(1))
                    for row in (np.unique(found[a:b]) for a, b in zip(of[:-1], of[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bins, pa.list_(pa.int64()))],
                                             ["id", "toxic", "bins"])

    def fit(batches):
        ids, toxic, rows = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            toxic += batch.column(1).to_pylist()
            rows += [np.asarray(x.values) for x in batch.column(2)]
        order = np.argsort(ids, kind="stable")
        model = fit_factors([rows[i] for i in order], np.array(toxic, dtype=float)[order])
        blobs = [model.column.tobytes(), np.float64(model.bias).tobytes(), model.weight.tobytes(), model.factors.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in blobs], ["c", "b", "w", "f"])

    terms = cut(texts.mapInArrow(read, "id long, toxic int, bins array<long>"))
    made = terms.coalesce(1).mapInArrow(fit, "c binary, b binary, w binary, f binary").collect()[0]
    weight, factors = np.frombuffer(made.w, np.float32), np.frombuffer(made.f, np.float32)
    return FactorModel(np.frombuffer(made.c, np.int32), float(np.frombuffer(made.b)[0]), weight,
                       factors.reshape(len(weight), len(factors) // max(1, len(weight))))


def score_toxicity(docs: DataFrame, model: FactorModel) -> DataFrame:
    """``(id, score)`` for every row of ``docs`` (id, text); a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = [score_terms(shared.value, bins, of) for _, bins, of in _terms(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["id", "score"])

    return docs.mapInArrow(run, "id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document. A fifth of the ids, by checksum, is
    held out of learning."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    docs = text_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    labels = text_table(spark, tables_dir, "labels").select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int"))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
