"""Evaluation of any ``(label, prediction)`` table, as DataFrames.

Each metric is one aggregation of conditional counts, reshaped into rows afterwards, so zero
cells appear without a grid table and nothing but the final handful of numbers is shuffled.
Division by zero gives 0, as classification reports conventionally do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col
from keelson.operators.running import by_ranges, running_totals


def _c(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def accuracy(df: DataFrame, label: str | Column, prediction: str | Column,
             by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct predictions and their share, optionally per group."""
    hit = F.sum(F.when(_c(label).eqNullSafe(_c(prediction)), 1).otherwise(0)).cast("long")
    n = F.count(F.lit(1))
    grouped = df.groupBy(*[col(b) for b in by]) if by else df.groupBy()
    return grouped.agg(n.alias("rows"), hit.alias("correct"), (hit / n).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str | Column, prediction: str | Column,
                     classes: Sequence[object] = (False, True)) -> DataFrame:
    """``(actual, predicted, rows)`` for every pair of ``classes``, 0 when unobserved."""
    y, p = _c(label), _c(prediction)
    cells = [(a, b) for a in classes for b in classes]
    one = df.agg(*[F.sum(F.when((y == F.lit(a)) & (p == F.lit(b)), 1).otherwise(0)).cast("long").alias(f"c{i}")
                   for i, (a, b) in enumerate(cells)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{i}").alias("rows"))
        for i, (a, b) in enumerate(cells)
    ])).alias("r")).select("r.*")


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str | Column, prediction: str | Column,
                          classes: Sequence[object] = (False, True),
                          names: Sequence[str] = ("False", "True")) -> DataFrame:
    """Per-class precision, recall, F1 and support; then accuracy, macro and weighted means."""
    y, p = _c(label), _c(prediction)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(F.when(y.eqNullSafe(p), 1).otherwise(0)).alias("hit")]
    for i, k in enumerate(classes):
        aggs += [F.sum(F.when((y == F.lit(k)) & (p == F.lit(k)), 1).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(p == F.lit(k), 1).otherwise(0)).alias(f"pp{i}"),
                 F.sum(F.when(y == F.lit(k), 1).otherwise(0)).alias(f"ap{i}")]
    one = df.agg(*aggs)
    per = []
    for i in range(len(classes)):
        prec = _ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        rec = _ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        per.append((prec, rec, _ratio(2 * prec * rec, prec + rec), F.col(f"ap{i}").cast("long")))
    k = float(len(classes))
    n = F.col("n").cast("long")
    rows = [F.struct(F.lit(name).alias("label"), pr.alias("precision"), rc.alias("recall"),
                     f1.alias("f1"), sup.alias("support"))
            for name, (pr, rc, f1, sup) in zip(names, per)]
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), _ratio(F.col("hit"), F.col("n")).alias("f1"),
                         n.alias("support")))
    macro = [sum((m[j] for m in per), F.lit(0.0)) / k for j in range(3)]
    weighted = [_ratio(sum((m[j] * m[3] for m in per), F.lit(0.0)), F.col("n")) for j in range(3)]
    for name, vals in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(F.struct(F.lit(name).alias("label"), vals[0].alias("precision"), vals[1].alias("recall"),
                             vals[2].alias("f1"), n.alias("support")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def compare_models(df: DataFrame, label: str | Column, predictions: Mapping[str, Column],
                   baseline: float) -> DataFrame:
    """Accuracy of each named predictor and its gain over ``baseline``, in one pass."""
    y = _c(label)
    n = F.count(F.lit(1))
    one = df.agg(*[(F.sum(F.when(y.eqNullSafe(p), 1).otherwise(0)) / n).alias(f"a{i}")
                   for i, p in enumerate(predictions.values())])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"a{i}").alias("accuracy"),
                 (F.col(f"a{i}") - F.lit(baseline)).alias("gain"))
        for i, name in enumerate(predictions)
    ])).alias("r")).select("r.*")


def ranking_curves(scored: DataFrame, label: str, score: str) -> DataFrame:
    """``(threshold, tp, fp, tpr, fpr, precision, roc_area, average_precision)`` for each distinct ``score``.

    Rows with a score at or above the threshold count as predicted true. ``roc_area`` is the area under the
    straight lines through the points so far, ``average_precision`` the sum of each rise in ``tpr`` times its
    precision; the lowest threshold carries both for the whole table. A rate whose class has no rows is NULL.
    """
    points = (scored.where(col(score).isNotNull()).groupBy(col(score).cast("double").alias("threshold"))
              .agg(F.count_if(col(label)).alias("t"), F.count_if(~col(label)).alias("f")))
    order = [F.desc("threshold")]
    ranged = by_ranges(points, order)
    trues, falses = ranged.agg(F.sum("t"), F.sum("f")).first()
    trues, falses = F.lit(float(trues or 0)), F.lit(float(falses or 0))
    counted = running_totals(ranged, order, {"tp": F.col("t"), "fp": F.col("f")})
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    areas = running_totals(counted, order, {
        "under": F.col("f") * (F.col("tp") - F.col("t") / 2), "gained": F.col("t") * precision})
    return areas.select("threshold", "tp", "fp", F.try_divide("tp", trues).alias("tpr"), F.try_divide("fp", falses).alias("fpr"), precision.alias("precision"),
                        F.try_divide("under", trues * falses).alias("roc_area"), F.try_divide("gained", trues).alias("average_precision"))
