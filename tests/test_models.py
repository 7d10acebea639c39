"""Fitted models: optimum, persistence, search, and the curves and scores made from them."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from keelson.operators.encode import OneHot, Standardize
from keelson.operators.impute import FillStats, fill_statistics
from keelson.operators.metrics import ranking_curves
from keelson.operators.models import Logistic, fit_logistic
from keelson.plans import modeling
from keelson.sources.tables import read_table


def newton(x, y, C):
    x, w = np.column_stack([np.ones(len(y)), x]), np.zeros(x.shape[1] + 1)
    free = np.diag([0.0] + [1.0] * (len(w) - 1))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(C * x.T @ (x * (p * (1 - p))[:, None]) + free, C * x.T @ (p - y) + free @ w)
    return w


def test_joint_fits_equal_single_newton_solves(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(900, 3)) * [1, 4, 0.2]
    x[:, 2] += x[:, 0]
    y, fold = draw.random(900) < 1 / (1 + np.exp(-x[:, 0] + x[:, 1] / 2)), np.arange(900) % 3
    rows = spark.createDataFrame([(bool(b), int(f), *map(float, r)) for b, f, r in zip(y, fold, x)], "y boolean, fold int, a double, b double, c double").repartition(4)
    settings = [(c, f) for c in (0.001, 1.0, 100.0) for f in (0, 2)] + [(1.0, None)]
    for (c, f), w in zip(settings, fit_logistic(rows, ["a", "b", "c"], "y", settings, fold="fold")):
        assert np.allclose(w, newton(x[fold != f], y[fold != f].astype(float), c), rtol=1e-5, atol=1e-7)


def test_models_survive_saving(spark):
    rows = spark.createDataFrame([(1.0, "a", True, True), (None, "b c", None, False), (5.5, None, False, True), (2.0, "a", True, False)],
                                 "n double, t string, b boolean, y boolean")
    stages, now = [], rows
    for stage in (FillStats(medianCols=["n"], modeCols=["t", "b"]), OneHot(inputCols=["t", "b"]), Standardize(inputCols=["n"]),
                  Logistic(inputCols=["n", "t_a", "b_True"], labelCol="y")):
        stages.append(stage.fit(now))
        now = stages[-1].transform(now)
    path = os.path.join(tempfile.mkdtemp(prefix="keelson-models-"), "m")
    PipelineModel(stages=stages).save(path)
    assert PipelineModel.load(path).transform(rows).collect() == now.collect()


def test_curves_equal_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    pairs = [(float(s), bool(t)) for s, t in zip(draw.integers(0, 40, 600) / 40, draw.random(600) < 0.4)]
    got = {r.threshold: r for r in ranking_curves(spark.createDataFrame(pairs, "s double, t boolean"), "t", "s").collect()}
    trues, falses = sum(t for _, t in pairs), sum(not t for _, t in pairs)
    roc = ap = 0.0
    last = (0.0, 0.0)
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp, fp = sum(t for x, t in pairs if x >= s), sum(not t for x, t in pairs if x >= s)
        now = (fp / falses, tp / trues)
        roc += (now[0] - last[0]) * (now[1] + last[1]) / 2
        ap += (now[1] - last[1]) * tp / (tp + fp)
        last, r = now, got.pop(s)
        assert (r.tp, r.fp) == (tp, fp) and np.allclose([r.fpr, r.tpr, r.precision, r.roc_area, r.average_precision], [*now, tp / (tp + fp), roc, ap])
    assert not got
    one = ranking_curves(spark.createDataFrame([(0.5, True)], "s double, t boolean"), "t", "s").first()
    assert one.tpr == 1 and one.fpr is None and one.roc_area is None


def test_holdout_curves_reach_the_whole_part(spark, small_dir):
    rows = modeling.holdout_curves(spark, small_dir).orderBy("threshold").collect()
    holdout = modeling.holdout_split(spark, small_dir).where("part = 'holdout'").count()
    low = rows[0]
    assert low.tp + low.fp == holdout and low.tpr == low.fpr == 1 and low.roc_area > 0.7
    share = max(low.tp, low.fp) / holdout
    assert max((r.tp + low.fp - r.fp) / holdout for r in rows) >= share + 0.1


def test_saved_models_score_as_fitted(spark, small_dir):
    rows = modeling.saved_model_scoring(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "manifest_test").select("PassengerId").distinct().count()
    assert all(r.forest_fitted == r.forest_loaded and r.logistic_fitted == r.logistic_loaded for r in rows)
    # The pipeline over raw rows gives what the coefficients over prepared features say.
    train = read_table(spark, small_dir, "manifest_train").dropDuplicates(["PassengerId"])
    piped = {r.PassengerId: r.probability for r in modeling.linear_pipeline(train).transform(train).collect()}
    c = {r.term: r.coefficient for r in modeling._coefficients(spark, modeling._fit_logistic(modeling._scaled_linear(train), modeling.LINEAR_FEATURES), modeling.LINEAR_FEATURES).collect()}
    for r in modeling._scaled_linear(train).collect():
        z = c["intercept"] + sum(c[n] * r[n] for n in modeling.LINEAR_FEATURES)
        assert piped[r.PassengerId] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-6)


def test_search_beats_the_majority(spark, small_dir):
    rows = modeling.tune_logistic(spark, small_dir).collect()
    labels = [r.Transported for r in modeling.stratified_folds(spark, small_dir).collect()]
    best = [r.mean_accuracy for r in rows if r.best]
    assert [r.c for r in rows] == modeling.C_GRID and len(best) == 1 and best[0] == max(r.mean_accuracy for r in rows)
    assert best[0] >= max(np.mean(labels), 1 - np.mean(labels)) + 0.1


def test_exact_median_of_continuous_values(spark):
    rows = spark.range(4001).select(F.rand(1).alias("a"), F.when(F.col("id") % 3 > 0, F.randn(2)).alias("b"), F.lit(None).cast("double").alias("c"))
    rows = spark.createDataFrame(rows.collect(), rows.schema).repartition(5)
    want = rows.agg(F.median("a"), F.median("b")).first()
    got = {r["column"]: r["number"] for r in fill_statistics(rows, ["a", "b", "c"], []).collect()}
    assert got == {"a": want[0], "b": want[1]}
