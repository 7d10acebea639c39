"""Per-group statistics attached back to row-level data, safe under heavily skewed keys.

A window partitioned by the group key would put every row of a group into one task; with a
charter group holding a large share of all rows that task becomes the job. Instead:

1. statistics are computed by ``groupBy`` aggregations, which combine map-side first, so a hot
   group shrinks to a handful of partial rows before any shuffle;
2. the one-row-per-group result is joined back with *salting* for hot keys: a key whose row
   count exceeds ``rows_per_task`` is spread over ``ceil(count / rows_per_task)`` join tasks,
   its statistics row replicated once per salt. Hot keys are those also holding at least
   ``hot_share`` of all rows, so the hot-key table has at most ``1 / hot_share`` rows and is
   safe to broadcast. Everything else is a plain shuffle (or, when adaptive execution measures
   it small, broadcast) join.

Salts come from a hash of the row, never from a random draw, so a recomputed task after an
executor loss routes every row exactly as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col

_SALT = "__salt"
_SALTS = "__salts"
_N = "__n"


def _match(pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        c = col(a).eqNullSafe(col(b))
        cond = c if cond is None else cond & c
    return cond


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
             rows_per_task: int, hot_share: float) -> DataFrame:
    """Keys holding more than ``rows_per_task`` rows and at least ``hot_share`` of all rows,
    with the number of salts each needs. At most ``1 / hot_share`` rows."""
    total = counts.agg(F.sum(col(count_col))).scalar()
    return (counts
            .where((col(count_col) > F.lit(rows_per_task)) & (col(count_col) >= total * F.lit(hot_share)))
            .select(*[col(k) for k in keys],
                    F.ceil(col(count_col) / F.lit(rows_per_task)).cast("int").alias(_SALTS)))


def attach_by_key(rows: DataFrame, stats: DataFrame, keys: Sequence[str], counts: DataFrame,
                  count_col: str, *, rows_per_task: int = 2_000_000, hot_share: float = 1e-4,
                  salt_by: Sequence[str] | None = None) -> DataFrame:
    """Left-join ``stats`` (one row per key) onto ``rows``, salting hot keys.

    ``counts`` holds the row count of each key in ``rows`` (column ``count_col``); it is often
    ``stats`` itself. Keys match null-safely. The output has the columns of ``rows`` followed by
    the non-key columns of ``stats``.
    """
    keys = list(keys)
    extra = [c for c in stats.columns if c not in keys]
    clash = set(extra) & set(rows.columns)
    if clash:
        raise ValueError(f"statistics columns clash with row columns: {sorted(clash)}")
    hk = [f"__hk{i}" for i in range(len(keys))]
    sk = [f"__sk{i}" for i in range(len(keys))]
    hot = hot_keys(counts, keys, count_col, rows_per_task, hot_share)
    hot = F.broadcast(hot.select(*[col(k).alias(h) for k, h in zip(keys, hk)], col(_SALTS)))
    salt_cols = [col(c) for c in (salt_by or rows.columns)]

    r = (rows.join(hot, _match(list(zip(keys, hk))), "left")
         .select(*[col(c) for c in rows.columns],
                 F.when(col(_SALTS).isNull(), F.lit(0))
                 .otherwise(F.pmod(F.xxhash64(*salt_cols), col(_SALTS))).cast("int").alias(_SALT)))

    s = stats.select(*[col(k).alias(x) for k, x in zip(keys, sk)], *[col(c) for c in extra])
    s = (s.join(hot, _match(list(zip(sk, hk))), "left")
         .select(*[col(x) for x in sk], *[col(c) for c in extra],
                 F.explode(F.sequence(F.lit(0), F.coalesce(col(_SALTS), F.lit(1)) - 1)).alias("__salt_s")))

    on = _match(list(zip(keys, sk))) & (col(_SALT) == col("__salt_s"))
    return r.join(s, on, "left").select(*[col(c) for c in rows.columns], *[col(c) for c in extra])


def group_profile(rows: DataFrame, keys: Sequence[str], mode_cols: Sequence[str],
                  size_col: str = "Group_Size", mode_suffix: str = "__mode") -> DataFrame:
    """One row per key: its row count and, for each of ``mode_cols``, the most frequent
    non-null value (ties to the smallest; NULL when the group has no value).

    One scan: rows that agree in the keys and all mode columns are counted first. Members of a group mostly agree,
    so a task that reads many groups holds little more than one count for each. Only the counts are then expanded
    into one entry per mode column plus a counting entry, and added up by ``(keys, column, value)``.
    The mode columns must share one data type.
    """
    keys = list(keys)
    types = {rows.schema[c].dataType.simpleString() for c in mode_cols}
    if len(types) > 1:
        raise ValueError(f"mode columns must share one type, got {sorted(types)}")
    vtype = types.pop() if types else "string"
    entries = [F.struct(F.lit(None).cast("string").alias("c"), F.lit(None).cast(vtype).alias("v"))]
    entries += [F.struct(F.lit(c).alias("c"), col(c).alias("v")) for c in mode_cols]
    alike = rows.groupBy(*[col(c) for c in dict.fromkeys([*keys, *mode_cols])]).agg(F.count(F.lit(1)).alias(_N))
    exploded = alike.select(*[col(k) for k in keys], _N, F.explode(F.array(*entries)).alias("e"))
    counted = (exploded
               .where(F.col("e.c").isNull() | F.col("e.v").isNotNull())
               .groupBy(*[col(k) for k in keys], F.col("e.c").alias("c"), F.col("e.v").alias("v"))
               .agg(F.sum(_N).alias(_N)))
    aggs = [F.sum(F.when(F.col("c").isNull(), F.col(_N))).cast("long").alias(size_col)]
    for c in mode_cols:
        best = F.min(F.when(F.col("c") == c, F.struct((-F.col(_N)).alias("neg"), F.col("v").alias("v"))))
        aggs.append(best.getField("v").alias(c + mode_suffix))
    return counted.groupBy(*[col(k) for k in keys]).agg(*aggs)


def with_group_stats(rows: DataFrame, keys: Sequence[str], mode_cols: Sequence[str] = (),
                     size_col: str = "Group_Size", mode_suffix: str = "__mode",
                     **attach_options) -> DataFrame:
    """``rows`` plus its group's row count (``size_col``) and, per mode column, the group mode
    (``<column><mode_suffix>``). Hot keys are found from a count-only aggregation, which is
    cheaper to evaluate than the full profile."""
    profile = group_profile(rows, keys, mode_cols, size_col, mode_suffix)
    counts = rows.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(_N))
    return attach_by_key(rows, profile, keys, counts, _N, **attach_options)


def group_size(rows: DataFrame, keys: Sequence[str], size_col: str = "Group_Size",
               **attach_options) -> DataFrame:
    """``rows`` plus the number of rows sharing its key (copies counted)."""
    return with_group_stats(rows, keys, (), size_col, **attach_options)


def fill_group_mode(rows: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    size_col: str | None = None, **attach_options) -> DataFrame:
    """Fill NULLs in ``cols`` with the most frequent value of the row's group (ties to the
    smallest); present values never change and all-missing groups stay NULL. When
    ``size_col`` is given, the group's row count is attached under that name as well."""
    suffix = "__mode"
    out = with_group_stats(rows, keys, cols, size_col or "__group_rows", suffix, **attach_options)
    filled = [F.coalesce(col(c), col(c + suffix)).alias(c) if c in cols else col(c) for c in rows.columns]
    extra = [col(size_col)] if size_col else []
    return out.select(*filled, *extra)
