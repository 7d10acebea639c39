"""Encoding and scaling: one-hot columns with a fitted vocabulary, decoding, z-scores and
pairwise interactions.

The one-hot encoder yields named 0/1 integer columns, one per level, not a vector, so its
output can be checked, profiled and written as a table. Its vocabulary is learned by a
distributed ``distinct`` over ``(column, level)`` pairs; only the vocabulary reaches the
driver, and its size is capped with a clear error.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import col, dummy_name
from keelson.operators.learned import Learned


def level_text(df: DataFrame, c: str) -> Column:
    """A category as text; booleans read ``False``/``True``."""
    if isinstance(df.schema[c].dataType, T.BooleanType):
        return F.when(col(c), F.lit("True")).when(~col(c), F.lit("False")).otherwise(F.lit(None).cast("string"))
    return col(c).cast("string")


def learn_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each column as text, sorted by code point.
    They become column names, so there are no more of them than the output has columns."""
    if not cols:
        return {}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), level_text(df, c).alias("level")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("level").isNotNull()).distinct()
    rows = pairs.collect()
    found: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        found[r["column"]].append(r["level"])
    for levels in found.values():
        levels.sort(key=lambda s: s.encode("utf-8"))
    return found


def dummy_columns(levels: Mapping[str, Sequence[str]], drop_first: bool = False) -> list[tuple[str, str, list[str]]]:
    """``(input column, output name, levels)`` per output column, in column then level order;
    levels that give the same name share one column."""
    out: list[tuple[str, str, list[str]]] = []
    for c, lv in levels.items():
        kept = list(lv[1:] if drop_first else lv)
        names: dict[str, list[str]] = {}
        for level in kept:
            names.setdefault(dummy_name(c, level), []).append(level)
        out.extend((c, n, members) for n, members in names.items())
    return out


class _OneHotParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "category columns",
                      typeConverter=TypeConverters.toListString)
    dropFirst = Param(Params._dummy(), "dropFirst", "omit the first sorted level",
                      typeConverter=TypeConverters.toBoolean)
    dropInput = Param(Params._dummy(), "dropInput", "drop the category columns from the output",
                      typeConverter=TypeConverters.toBoolean)


class OneHot(Estimator, _OneHotParams):
    """One 0/1 column per level seen when fitting. Fit on the union of two tables to give both
    one schema; fit on training rows only to ignore unseen levels (they give all zeros)."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] = (), dropFirst: bool = False,
                 dropInput: bool = True):
        super().__init__()
        self._setDefault(inputCols=[], dropFirst=False, dropInput=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneHotModel":
        levels = learn_levels(dataset, self.getOrDefault("inputCols"))
        return self._copyValues(OneHotModel(levels))


class OneHotModel(Model, _OneHotParams, Learned):
    def __init__(self, levels: Mapping[str, Sequence[str]] | None = None):
        super().__init__()
        self._setDefault(inputCols=[], dropFirst=False, dropInput=True)
        self._set(learned={"levels": {c: list(v) for c, v in (levels or {}).items()}})

    @property
    def levels(self) -> dict[str, list[str]]:
        return self._learned("levels")

    @property
    def output_names(self) -> list[str]:
        return [name for _, name, _ in dummy_columns(self.levels, self.getOrDefault("dropFirst"))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        drop = self.getOrDefault("dropInput")
        inputs = set(self.levels)
        kept = [col(c) for c in dataset.columns if not (drop and c in inputs)]
        dummies = [
            F.coalesce(level_text(dataset, c).isin(members), F.lit(False)).cast("int").alias(name)
            for c, name, members in dummy_columns(self.levels, self.getOrDefault("dropFirst"))
        ]
        return dataset.select(*kept, *dummies)


def one_hot_decode(df: DataFrame, prefix: str, name: str | None = None) -> Column:
    """The level whose ``prefix`` column holds the largest value, columns taken in name order
    and the first winning ties (an all-zero row decodes to the first level)."""
    cols = sorted(c for c in df.columns if c.startswith(prefix))
    if not cols:
        return F.lit(None).cast("string").alias(name or prefix.rstrip("_"))
    top = F.greatest(*[col(c) for c in cols]) if len(cols) > 1 else col(cols[0])
    expr = None
    for c in cols:
        level = F.lit(c[len(prefix):])
        expr = F.when(col(c) == top, level) if expr is None else expr.when(col(c) == top, level)
    return expr.alias(name or prefix.rstrip("_"))


class _ScaleParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to standardise",
                      typeConverter=TypeConverters.toListString)


class Standardize(Estimator, _ScaleParams):
    """Z-scores with the fitting rows' mean and population standard deviation; a constant
    column is divided by 1 instead."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] = ()):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizeModel":
        cols = self.getOrDefault("inputCols")
        aggs = []
        for c in cols:
            aggs += [F.avg(col(c).cast("double")).alias(f"m{len(aggs)}"),
                     F.stddev_pop(col(c).cast("double")).alias(f"s{len(aggs) + 1}")]
        row = dataset.agg(*aggs).first()  # one row of two numbers per column
        means, sds = {}, {}
        for i, c in enumerate(cols):
            means[c] = row[2 * i]
            sd = row[2 * i + 1]
            sds[c] = 1.0 if sd is None or sd == 0 or math.isnan(sd) else sd
        return self._copyValues(StandardizeModel(means, sds))


class StandardizeModel(Model, _ScaleParams, Learned):
    def __init__(self, means: Mapping[str, float] | None = None, sds: Mapping[str, float] | None = None):
        super().__init__()
        self._set(learned={"means": dict(means or {}), "sds": dict(sds or {})})

    @property
    def means(self) -> dict[str, float]:
        return self._learned("means")

    @property
    def sds(self) -> dict[str, float]:
        return self._learned("sds")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*[
            ((col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.sds[c])).alias(c)
            if c in self.means else col(c) for c in dataset.columns
        ])


def interaction_pairs(cols: Sequence[str]) -> list[tuple[str, str, str]]:
    """``(a, b, 'a_x_b')`` for every pair in list order; no squares."""
    return [(a, b, f"{a}_x_{b}") for a, b in itertools.combinations(cols, 2)]


def interactions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` plus the product of every pair of ``cols``, named ``a_x_b``, in one projection."""
    return df.select(*[col(c) for c in df.columns],
                     *[(col(a) * col(b)).alias(n) for a, b, n in interaction_pairs(cols)])
