"""Seeded, exact splits and folds that do not depend on row order or partitioning.

Each unit (a distinct key) gets a 60-bit pseudo-random number from ``md5(seed:key)``. Units are
ranked by that number exactly, without a global sort or a single-task window:

1. the number is cut into ``ceil(n / rows_per_bucket)`` equal-width buckets, which preserve
   order and are balanced because the hash is uniform (a hot group does not make a hot
   bucket, since units are distinct keys);
2. units are counted per bucket, and each bucket's offset is the running count over the
   small bucket table;
3. within a bucket, ``row_number`` ranks by ``(hash, key)``; the global rank is offset plus
   local rank.

Stratified folds take ``rank mod k`` within each class, so fold sizes within a class differ by at most one.

A holdout is the ``ceil(share * n)`` units with the lowest numbers. The last of them alone decides where any other
unit belongs, so it is looked up, and no unit is ranked or joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import col

HASH_BITS = 60


def unit_hash(key: str | Column, seed: int) -> Column:
    """The leading 15 hex digits of ``md5('<seed>:<key>')`` as a non-negative integer."""
    k = col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hash_rank(units: DataFrame, key: str, seed: int, by: Sequence[str] = (),
              rank_col: str = "rank", rows_per_bucket: int = 1_000_000, n: int | None = None) -> DataFrame:
    """``units`` (one row per key) plus the 0-based rank of each key in seeded-hash order,
    within each ``by`` group. ``n`` is the number of units, where it is known already."""
    by = list(by)
    n = units.count() if n is None else n
    buckets = max(1, math.ceil(n / rows_per_bucket))
    width = float(2 ** HASH_BITS) / buckets
    h = units.select(*[col(c) for c in units.columns], unit_hash(key, seed).alias("__h"))
    h = h.withColumn("__b", F.least(F.floor(F.col("__h") / F.lit(width)), F.lit(buckets - 1)).cast("long"))
    counts = h.groupBy(*[col(c) for c in by], "__b").agg(F.count(F.lit(1)).alias("__c"))
    # The running count runs over the bucket table: ``buckets`` rows per group.
    w = Window.partitionBy(*[col(c) for c in by]).orderBy("__b") if by else Window.orderBy("__b")
    offsets = counts.select(*[col(c) for c in by], "__b",
                            (F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                             - F.col("__c")).alias("__off"))
    local = Window.partitionBy(*[col(c) for c in by], "__b").orderBy("__h", col(key))
    ranked = h.withColumn("__r", F.row_number().over(local))
    out = ranked.join(offsets, by + ["__b"], "left")
    return out.select(*[col(c) for c in units.columns],
                      (F.col("__off") + F.col("__r") - 1).cast("long").alias(rank_col))


def holdout_part(df: DataFrame, key: str, share: float = 0.2, seed: int = 42, rows_per_bucket: int = 100_000) -> Column:
    """An expression over ``key``: 'holdout' for exactly ``ceil(share * d)`` of the ``d`` distinct keys in ``df``, else
    'fit', and null for a missing key.

    Keys are counted by 4096 ranges of their numbers. The range of the last held-out key is parted again until it has
    at most ``rows_per_bucket`` keys, which are then sorted."""
    number, bits, left, here = unit_hash(key, seed), HASH_BITS, None, F.lit(True)
    while True:
        bits -= 12
        place = F.shiftright(number, bits)
        counts = df.where(here).select(col(key)).distinct().groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n")).collect()
        if left is None:
            left = math.ceil(share * sum(r.n for r in counts) - 1e-9)
        last = None
        for last in sorted((r for r in counts if r.place is not None), key=lambda r: r.place):
            if left <= last.n:
                break
            left -= last.n
        if last is None or left == 0:
            return F.when(col(key).isNotNull(), "fit")
        here = place == last.place
        if last.n <= rows_per_bucket or bits == 0:
            break
    last = df.where(here).select(number.alias("number"), col(key).alias("key")).distinct().orderBy("number", "key").offset(min(left, last.n) - 1).first()
    held = (number < last.number) | ((number == last.number) & (col(key) <= F.lit(last.key)))
    return F.when(held, "holdout").when(col(key).isNotNull(), "fit")


def holdout_split(df: DataFrame, key: str, share: float = 0.2, seed: int = 42,
                  part_col: str = "part", **options) -> DataFrame:
    """``(key, part)`` per distinct key: exactly ``ceil(share * d)`` keys are 'holdout', the
    rest 'fit'."""
    part = holdout_part(df, key, share, seed, **options)
    return df.select(col(key)).distinct().select(col(key), F.coalesce(part, F.lit("fit")).alias(part_col))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold", **options) -> DataFrame:
    """``(key, label, fold)`` per distinct key, folds ``0..k-1`` balanced within each label."""
    units = df.select(col(key), col(label)).distinct()
    ranked = hash_rank(units, key, seed, by=[label], **options)
    return ranked.select(col(key), col(label), F.pmod(F.col("rank"), F.lit(k)).cast("int").alias(fold_col))
