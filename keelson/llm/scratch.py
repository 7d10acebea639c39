"""Lineage cuts in the shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import checkpoint_root, fresh_dir

BROADCAST_ROWS = 2_000_000


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that a lost executor
    does not rerun what came before."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back. Later steps read only the
    columns they need, and Spark knows the true size, where ``cut`` carries on the plan's estimate: with
    joins in a loop that estimate grows without bound."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; beyond that the join
    shuffles. Meant for narrow tables of ids that are already materialised."""
    return F.broadcast(df) if df.count() <= max_rows else df


def text_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
