"""Imputation: by rule, by constant, and from statistics learned on training rows.

``FillStats`` is a ``pyspark.ml`` Estimator, so it composes into a ``Pipeline`` and is refitted
inside every cross-validation fold; its model fills NULLs with literals, which Catalyst folds
into a single projection.

Statistics are computed from one scan. Each row is expanded into ``(column, value)`` entries
and counted per distinct value with a map-side-combining aggregation, so the shuffled data is
bounded by the number of distinct values per column, not by rows:

* an exact median reads the running count over a column's sorted distinct values, which are dealt out by
  ranges, so that a column of continuous values is no task's alone;
* an approximate median uses ``percentile_approx`` sketches, for columns with very many
  distinct values;
* a mode is the most frequent value, ties to the smallest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import col
from keelson.operators.learned import Learned
from keelson.operators.running import by_ranges, running_totals


def fill_where(df: DataFrame, condition: Column, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Where ``condition`` is true, NULLs in ``cols`` become ``value``. Present values and rows
    where the condition is false or NULL are unchanged."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(*[
        F.when(cond & col(c).isNull(), F.lit(value)).otherwise(col(c)).alias(c) if c in cols else col(c)
        for c in df.columns
    ])


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Unconditional fill: each NULL in a listed column becomes its constant."""
    return df.select(*[
        F.coalesce(col(c), F.lit(values[c])).alias(c) if c in values else col(c) for c in df.columns
    ])


def _text(c: str) -> Column:
    return col(c).cast("string")


def _entries(df: DataFrame, median_cols: Sequence[str], mode_cols: Sequence[str]) -> DataFrame:
    """One ``(column, kind, number, level)`` entry per non-null cell of the listed columns."""
    structs = [F.struct(F.lit(c).alias("column"), F.lit("median").alias("kind"),
                        col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("level"))
               for c in median_cols]
    structs += [F.struct(F.lit(c).alias("column"), F.lit("mode").alias("kind"),
                         F.lit(None).cast("double").alias("number"), _text(c).alias("level"))
                for c in mode_cols]
    e = df.select(F.explode(F.array(*structs)).alias("e")).select("e.*")
    return e.where(F.col("number").isNotNull() | F.col("level").isNotNull())


def fill_statistics(df: DataFrame, median_cols: Sequence[str], mode_cols: Sequence[str],
                    approx_accuracy: int | None = None) -> DataFrame:
    """Rows ``(column, kind, number, level)``: the median of each ``median_cols`` column (kind
    'median', exact with the middle two averaged, or within rank error ``1/approx_accuracy``
    when given) and the mode of each ``mode_cols`` column as text (kind 'mode', ties to the
    smallest text). A column with no present value has no row."""
    entries = _entries(df, median_cols, mode_cols)
    counted = (entries.where(F.col("kind") == "mode") if approx_accuracy else entries).groupBy("column", "kind", "number", "level").agg(F.count(F.lit(1)).alias("n"))

    if approx_accuracy:
        medians = (entries.where(F.col("kind") == "median")
                   .groupBy("column", "kind")
                   .agg(F.percentile_approx("number", 0.5, approx_accuracy).alias("number"))
                   .select("column", "kind", "number", F.lit(None).cast("string").alias("level")))
    else:
        # The counts are dealt out by ranges of column and value, so no task holds all values of a column.
        order = [F.asc("column"), F.asc("number"), F.asc("level")]
        counted = by_ranges(counted, order)
        numbers = counted.where(F.col("kind") == "median")
        totals = numbers.groupBy("column").agg(F.sum("n").alias("total"))
        ranked = running_totals(numbers, order, {"upto": F.col("n")}, by=["column"]).join(totals, "column")
        # Ranks counted from 1: the lower and upper middle of ``total`` values.
        lo = F.floor((F.col("total") + 1) / 2)
        hi = F.floor(F.col("total") / 2) + 1
        medians = (ranked.groupBy("column", "kind")
                   .agg(F.min(F.when(F.col("upto") >= lo, F.col("number"))).alias("lo"),
                        F.min(F.when(F.col("upto") >= hi, F.col("number"))).alias("hi"))
                   .select("column", "kind", ((F.col("lo") + F.col("hi")) / 2).alias("number"),
                           F.lit(None).cast("string").alias("level")))
    modes = (counted.where(F.col("kind") == "mode")
             .groupBy("column", "kind")
             .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("level").alias("level"))).alias("best"))
             .select("column", "kind", F.lit(None).cast("double").alias("number"), F.col("best.level").alias("level")))
    return medians.unionByName(modes)


def _literal(level: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.lit(level == "true")
    return F.lit(level).cast(dtype)


class _FillParams(Params):
    medianCols = Param(Params._dummy(), "medianCols", "columns filled with their median",
                       typeConverter=TypeConverters.toListString)
    modeCols = Param(Params._dummy(), "modeCols", "columns filled with their mode",
                     typeConverter=TypeConverters.toListString)
    approxAccuracy = Param(Params._dummy(), "approxAccuracy",
                           "0 for exact medians, else percentile_approx accuracy",
                           typeConverter=TypeConverters.toInt)


class FillStats(Estimator, _FillParams):
    """Learn medians and modes on the rows it is fitted on, and fill NULLs with them."""

    @keyword_only
    def __init__(self, *, medianCols: Sequence[str] = (), modeCols: Sequence[str] = (),
                 approxAccuracy: int = 0):
        super().__init__()
        self._setDefault(medianCols=[], modeCols=[], approxAccuracy=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FillStatsModel":
        stats = fill_statistics(dataset, self.getOrDefault("medianCols"), self.getOrDefault("modeCols"),
                                self.getOrDefault("approxAccuracy") or None)
        rows = stats.collect()  # one row per column: bounded by the number of columns
        model = FillStatsModel(
            medians={r["column"]: r["number"] for r in rows if r["kind"] == "median"},
            modes={r["column"]: r["level"] for r in rows if r["kind"] == "mode"},
        )
        return self._copyValues(model)


class FillStatsModel(Model, _FillParams, Learned):
    """Fill NULLs with learned statistics; a column without a statistic stays as it is."""

    def __init__(self, medians: Mapping[str, float] | None = None, modes: Mapping[str, str] | None = None):
        super().__init__()
        self._set(learned={"medians": dict(medians or {}), "modes": dict(modes or {})})

    @property
    def medians(self) -> dict[str, float]:
        return self._learned("medians")

    @property
    def modes(self) -> dict[str, str]:
        return self._learned("modes")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = []
        for f in dataset.schema.fields:
            c = col(f.name)
            if f.name in self.medians:
                c = F.coalesce(c, F.lit(self.medians[f.name]).cast(f.dataType))
            elif f.name in self.modes:
                c = F.coalesce(c, _literal(self.modes[f.name], f.dataType))
            out.append(c.alias(f.name))
        return dataset.select(*out)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as rows ``(column, kind, number, level)``."""
        rows = [(c, "median", float(v), None) for c, v in self.medians.items()]
        rows += [(c, "mode", None, v) for c, v in self.modes.items()]
        return spark.createDataFrame(rows, "column string, kind string, number double, level string")
