"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are counted per combination of source, language and topic. Weights on these cells are scaled to the
target total of each source, then of each language, then of each topic, again and again until all three
hold. The weights become sampling probabilities of documents, so the sample has the target mix while
combinations keep their own proportions as far as the targets allow. With a token budget, a combination that has
fewer tokens than its part of the budget is taken whole and falls short by itself; the others fill up what their
targets still allow.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.scratch import stored, text_table

logger = logging.getLogger(__name__)

# Topics by the first kind of content that a text shows.
TOPICS = {
    "legal": r"(?i)\b(licen[sc]e|copyright|warranty|all rights reserved)\b",
    "contact": r"\S@\S+\.\w|https?://|\+\d+ ?\(\d",
    "table": r"(?:\|[^|\n]*){8}",
    "numbers": r"\d{6}",
}


def topic_of(text: Column) -> Column:
    """The first topic whose pattern the text holds, else ``prose``."""
    return F.coalesce(*(F.when(text.rlike(p), F.lit(t)) for t, p in TOPICS.items()), F.lit("prose"))


def tempered(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """Target shares that lift small values of ``dim``: token shares to a power under 1."""
    return cells.groupBy(dim).agg(F.sum("tokens").alias("t")).where("t > 0").select(dim, F.pow("t", F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 30, tolerance: float = 1e-3,
         budget: float | None = None) -> DataFrame:
    """``cells`` (one row per combination, with ``tokens``) plus ``weight``, such that the sums of weight
    over each key of ``targets`` have the shares that its table (key, share) gives.

    A value that a target leaves out gets weight 0. Stops when no sum is off by more than ``tolerance``
    of its target, or after ``rounds`` rounds where targets contradict each other. The weights sum to 1.

    With a ``budget`` in tokens no weight is above the part of the budget that the combination's tokens make.
    Sums may then stay below their targets, and it also stops once a round changes no weight by more than
    ``tolerance``.
    """
    now = stored(cells.withColumn("weight", F.col("tokens").cast("double")))
    shares = {dim: stored(t.join(now.where("weight > 0").select(dim).distinct(), dim)) for dim, t in targets.items()}
    sums = {dim: t.agg(F.sum("share")).first()[0] or 1.0 for dim, t in shares.items()}
    shares = {dim: t.withColumn("share", F.col("share") / F.lit(sums[dim])) for dim, t in shares.items()}
    if budget:
        # A value that lacks tokens falls short by itself; the totals of the other keys follow the sum that is left.
        shares = {dim: stored(t.join(now.groupBy(dim).agg(F.sum("tokens").alias("t")), dim)
                           .select(dim, F.least("share", F.col("t") / F.lit(float(budget))).alias("share"))) for dim, t in shares.items()}
        sums = {dim: t.agg(F.sum("share")).first()[0] or 1.0 for dim, t in shares.items()}
        shares = {dim: t.withColumn("share", F.col("share") * F.lit(min(sums.values()) / sums[dim])) for dim, t in shares.items()}
    for dim, share in shares.items():
        now = now.join(share.withColumnRenamed("share", f"aim_{dim}"), dim, "left")
    now = stored(now.fillna(0.0, [f"aim_{dim}" for dim in shares]))
    most = F.col("tokens") / F.lit(float(budget)) if budget else F.lit(None).cast("double")
    for _ in range(rounds):
        now, off = now.withColumn("last", F.col("weight")), []
        for dim in shares:
            sums = now.groupBy(dim).agg(F.sum("weight").alias("have"))
            factor = F.when(F.col("have") > 0, F.col(f"aim_{dim}") / F.col("have")).otherwise(0.0)
            now = (now.join(sums, dim).withColumn("weight", F.least(F.col("weight") * factor, most))
                   .withColumn(f"off_{dim}", F.abs(factor - 1)).drop("have"))
            off.append(F.max(F.when(F.col("weight") > 0, F.col(f"off_{dim}"))))
        now = stored(now)
        moved = F.max(F.when(F.col("weight") > 0, F.abs(F.col("weight") / F.col("last") - 1)))
        worst, moved = now.agg(F.greatest(*off, F.lit(0.0)), F.coalesce(moved, F.lit(0.0))).first()
        now = now.drop("last", *(f"off_{dim}" for dim in shares))
        if worst <= tolerance or budget and moved <= tolerance:
            break
    else:
        logger.warning("after %d rounds a sum is still off its target by %.1f %%", rounds, 100 * worst)
    return now.drop(*(f"aim_{dim}" for dim in shares))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", topic: Column | None = None, targets: dict[str, DataFrame] | None = None,
                  power: float = 0.9, seed: int = 0, size: float | None = None) -> DataFrame:
    """``(doc_id, source, lang, topic, tokens, probability, kept)`` for every row of ``docs``.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to tables (value, share); one left out is the
    corpus's own shares to the power ``power``. ``probability`` is proportional to target weight over tokens.
    ``size`` is the token budget of the sample, as a share of the corpus's tokens: a combination with too few
    tokens for its part is kept whole and does not make the others smaller. Without ``size`` the mix is met
    exactly, and the scarcest combination, with probability 1, sets how large the sample is. ``kept`` compares
    the probability with a hash of the id, the same in every run with the same ``seed``.

    Null sources and languages are a value of their own, the empty string. Texts without words have no
    tokens, so no probability, and are not kept. Repeated rows are kept or left together.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        (topic if topic is not None else topic_of(text)).alias("topic"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"))
    rows = stored(rows)
    dims = ["source", "lang", "topic"]
    cells = stored(rows.groupBy(*dims).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    aims = {dim: (targets or {}).get(dim) for dim in dims}
    aims = {dim: tempered(cells, dim, power) if aim is None else aim.toDF(dim, "share") for dim, aim in aims.items()}
    budget = size * (cells.agg(F.sum("tokens")).first()[0] or 0) if size else None
    rates = rake(cells, aims, budget=budget).select(*dims, (F.col("weight") / F.col("tokens")).alias("rate"))
    top = 1 / budget if budget else rates.agg(F.max("rate")).first()[0] or 1.0
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(rates, dims, "left")
            .withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.coalesce(F.col("rate") / top, F.lit(0.0)), F.lit(1.0))).otherwise(0.0))
            .select("doc_id", *dims, "tokens", "probability", (drawn < F.col("probability")).alias("kept")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampling probability and whether the mix keeps it, for a sample as large as the corpus
    where the targets allow it."""
    return mix_documents(text_table(spark, tables_dir, "documents"), size=1.0)
