"""Structured Streaming over manifest files as they arrive in a folder.

* ``start_null_profile``: running row and NULL counts per column. The aggregate is global, so
  its state is one row of counters whatever the volume; each micro-batch rewrites the
  complete result, and the checkpoint records which files were counted, so a restart never
  counts a file twice.
* ``start_scoring``: scores arriving passengers with a model fitted beforehand. Copies of an
  id are dropped by streaming deduplication (state keyed by id, spread over the shuffle
  partitions; use the RocksDB state store for large volumes), and predictions are appended to
  a Parquet table whose commit log makes every micro-batch land exactly once.

Both return the started query; ``trigger="available"`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.columns import col


def read_arriving(spark: SparkSession, source_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the row count and, per column, its NULL count."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(df.columns)])


def counts_to_rows(counts: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, rows, nulls)`` per column from the one-row counter table."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("rows").cast("long").alias("rows"),
                 F.col(f"nulls_{i}").cast("long").alias("nulls"))
        for i, c in enumerate(columns)
    ])).alias("r")).select("r.*")


def _trigger(writer, trigger: str):
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_null_profile(spark: SparkSession, source_dir: str, schema: T.StructType, output_dir: str,
                       checkpoint_dir: str, trigger: str = "available") -> StreamingQuery:
    stream = read_arriving(spark, source_dir, schema)
    counts = null_counts(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch writes the complete counts into its own folder; a replay of the same
        # batch after a failure rewrites only that batch's folder with the same counts.
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, trigger).start()


def read_null_profile(spark: SparkSession, output_dir: str, columns: list[str]) -> DataFrame:
    """The counts of the latest micro-batch as ``(column, rows, nulls)``."""
    counts = spark.read.parquet(output_dir)
    latest = counts.agg(F.max("batch")).scalar()
    return counts_to_rows(counts.where(F.col("batch") == latest), columns)


def start_scoring(spark: SparkSession, source_dir: str, schema: T.StructType, model: PipelineModel,
                  key: str, feature_cols: list[str], label: str, output_dir: str, checkpoint_dir: str,
                  trigger: str = "available") -> StreamingQuery:
    stream = read_arriving(spark, source_dir, schema).select(col(key), *[col(c) for c in feature_cols])
    fresh = stream.dropDuplicates([key])
    scored = model.transform(fresh).select(col(key), (F.col("prediction") == 1.0).alias(label))
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, trigger).start()
