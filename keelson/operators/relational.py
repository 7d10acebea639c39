"""Projection, alignment, set difference and ordered slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import col


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns that exist (in the listed order), then drop any listed names;
    names the table lacks are ignored."""
    names = [c for c in keep if c in df.columns] if keep is not None else list(df.columns)
    dropped = set(drop)
    return df.select(*[col(c) for c in names if c not in dropped])


def align_on_key(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str],
                 suffixes: tuple[str, str] = ("_raw", "_proc")) -> DataFrame:
    """Inner equi-join on ``key``; each listed column appears once per side with its suffix.
    A key with k rows on the left and m on the right gives k*m rows."""
    lsel = left.select(col(key), *[col(c).alias(c + suffixes[0]) for c in cols])
    rsel = right.select(col(key).alias("__key"), *[col(c).alias(c + suffixes[1]) for c in cols])
    joined = lsel.join(rsel, col(key) == col("__key"), "inner")
    return joined.select(col(key), *[col(c + s) for c in cols for s in suffixes])


def key_difference(reference: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``(side, key)``: distinct keys of ``reference`` absent from ``other`` ('missing') and
    distinct keys of ``other`` absent from ``reference`` ('extra')."""
    both = (reference.select(col(key), F.lit(True).alias("__here"), F.lit(False).alias("__there"))
            .union(other.select(col(key), F.lit(False), F.lit(True)))
            .groupBy(col(key)).agg(F.max("__here").alias("__here"), F.max("__there").alias("__there")))
    # A null key equals no other.
    alone = ~(F.col("__here") & F.col("__there")) | col(key).isNull()
    sides = F.array_compact(F.array(F.when(F.col("__here"), "missing"), F.when(F.col("__there"), "extra")))
    return both.where(alone).select(F.explode(sides).alias("side"), col(key))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1. The limit runs as a
    distributed top-k (each partition keeps its best ``k``); the rank is assigned over those
    ``k`` rows only."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *best.columns)


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``key`` order."""
    return df.orderBy(col(key)).limit(n)
