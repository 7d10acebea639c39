"""Running totals over a whole table in sorted order, without sorting it in one task.

The rows are dealt out by ranges of the order and stored, so that every later pass sees the same ranges. Each
range is summed, the sums give each range its offset, and running totals within a range start from there. Only
the table of ranges passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import col
from keelson.session import fresh_dir

RANGE = "__range"


def by_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` written in ranges of ``order``, with the number of each row's range. It is written as it comes
    first: finding the ranges reads every row once more, and should not compute it again."""
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, "ranges")
    df.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    return spark.read.parquet(f"{folder}/ranges")


def running_totals(ranged: DataFrame, order: Sequence[Column], totals: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """``ranged``, a result of ``by_ranges`` in the same ``order``, plus for each name in ``totals`` the sum of its
    expression over all rows up to this one, per group of ``by``. The order must begin with ``by`` and leave no
    ties."""
    keys = [col(c) for c in by]
    sums = ranged.groupBy(*keys, RANGE).agg(*(F.sum(e).alias(f"__{n}") for n, e in totals.items()))
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, RANGE, *(F.coalesce(F.sum(f"__{n}").over(before), F.lit(0)).alias(f"__{n}") for n in totals))
    upto = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranged.withColumns({n: F.sum(e).over(upto) for n, e in totals.items()})
    return inside.join(offsets, [*by, RANGE]).withColumns({n: F.col(n) + F.col(f"__{n}") for n in totals}).drop(*(f"__{n}" for n in totals))
