"""Operator behaviour on small hand-made tables and on the sf0.001 manifests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import parse_number, right_closed_bins, split_parts
from keelson.operators import groups, relational, selection
from keelson.operators.encode import interactions, learn_levels
from keelson.operators.impute import FillStats, fill_statistics
from keelson.plans import features, modeling, recipe
from keelson.sources.csv import read_csv, write_csv
from keelson.sources.tables import TRAIN_SCHEMA, read_table

# Made-up passengers for the test, each exercising one edge: lowest bin edge, rule fill,
# group-mode tie, all-missing group, malformed and short cabins, out-of-range age, and levels
# seen only in the test split.
EDGE_ROWS = [
    ("0001_01", "Earth", False, "B/0/P", "TRAPPIST-1e", 0.0, False, 0.0, 0.0, 0.0, 0.0, 0.0, "Guest 1", True, "train"),
    ("0002_01", "Mars", True, "F/1/S", "55 Cancri e", 5.0, False, None, 0.0, 0.0, 0.0, 0.0, "Guest 2", True, "train"),
    ("0002_02", "Europa", False, "F/2/S", None, 12.0, False, 10.0, 0.0, 0.0, 0.0, 0.0, "Guest 3", False, "train"),
    ("0002_03", None, None, None, None, 18.0, None, 20.0, 0.0, 0.0, 0.0, 0.0, None, False, "train"),
    ("0003_01", None, False, "G/x/P", "TRAPPIST-1e", None, True, None, 0.0, 0.0, 0.0, 0.0, "Guest 5", False, "train"),
    ("0004_01", "Earth", False, "G/7", "TRAPPIST-1e", 55.0, False, 30.0, 0.0, 0.0, 5.0, 0.0, "Guest 6", True, "train"),
    ("0005_01", "Earth", True, "A/9/S", "TRAPPIST-1e", 56.0, False, 40.0, 0.0, 0.0, 0.0, 0.0, "Guest 7", True, "train"),
    ("0006_01", "Earth", False, "F/10/S", "TRAPPIST-1e", 121.0, False, 50.0, 0.0, 0.0, 0.0, 0.0, "Guest 8", False, "train"),
    ("0007_01", None, True, "T/3/P", "PSO J318.5-22", None, False, None, 0.0, 0.0, 0.0, 0.0, "Guest 9", None, "test"),
    ("0008_01", "Mars", None, "F/4/S", None, 35.0, None, None, 0.0, 0.0, 0.0, 0.0, "Guest 10", None, "test"),
]


@pytest.fixture(scope="module")
def edge(spark):
    schema = T.StructType(TRAIN_SCHEMA.fields + [T.StructField("split", T.StringType(), True)])
    df = spark.createDataFrame(EDGE_ROWS, schema)
    train = df.where("split = 'train'").drop("split")
    test = df.where("split = 'test'").drop("split", "Transported")
    return train, test


def test_edge_rows_follow_the_recipe(edge):
    train, test = edge
    built, stats, _ = recipe.build_features(train, test)
    assert stats.medians["Age"] == 18.0 and stats.medians["RoomService"] == 20.0
    assert stats.medians["Cabin_Num"] == 4.5
    rows = {r["PassengerId"]: r for r in built.collect()}
    assert rows["0001_01"]["Age_Group_0_5"] == 1
    assert rows["0002_01"]["RoomService"] == 0.0 and rows["0002_01"]["Age_Group_0_5"] == 1
    assert rows["0002_02"]["Destination_55_Cancri_e"] == 1 and rows["0002_02"]["Group_Size"] == 3
    # Tie between Mars and Europa goes to the smaller text; 4.5 truncates to 4.
    assert rows["0002_03"]["HomePlanet_Europa"] == 1 and rows["0002_03"]["Cabin_Num"] == 4
    assert rows["0003_01"]["HomePlanet_Earth"] == 1 and rows["0003_01"]["Cabin_Num"] == 4
    assert rows["0004_01"]["Cabin_Side_S"] == 1 and rows["0004_01"]["Age_Group_36_55"] == 1
    assert rows["0004_01"]["Total_Spending"] == 35.0
    assert rows["0005_01"]["RoomService"] == 40.0 and rows["0005_01"]["Age_Group_55_"] == 1
    band = [rows["0006_01"][c] for c in built.columns if c.startswith("Age_Group_")]
    assert band == [0] * len(band)
    assert rows["0007_01"]["Cabin_Deck_T"] == 1 and rows["0007_01"]["Destination_PSO_J318_5_22"] == 1
    assert rows["0008_01"]["CryoSleep"] == 0 and rows["0008_01"]["Destination_TRAPPIST_1e"] == 1


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 5.0, 5.5, 55.0, 120.0, 120.5, None]], "a double")
    out = [r[0] for r in df.select(right_closed_bins("a", recipe.AGE_EDGES, recipe.AGE_LABELS)).collect()]
    assert out == [None, "0-5", "0-5", "6-12", "36-55", "55+", None, None]


def test_split_parts_never_raise(spark):
    df = spark.createDataFrame([("G//S",), ("F/12",), (None,), ("a/b/c/d",)], "c string")
    got = [tuple(r) for r in df.select(*split_parts("c", "/", 3)).collect()]
    assert got == [("G", "", "S"), ("F", "12", None), (None, None, None), ("a", "b", "c")]


def test_exact_median_and_mode_ties(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, k string")
    stats = {r["column"]: r for r in fill_statistics(df, ["x"], ["k"]).collect()}
    assert stats["x"]["number"] == 2.5 and stats["k"]["level"] == "a"
    model = FillStats(medianCols=["x"], modeCols=["k"]).fit(df)
    assert model.transform(df).where("x IS NULL OR k IS NULL").count() == 0


def test_salted_join_matches_plain_join(spark, small_dir):
    rows = read_table(spark, small_dir, "manifest_train").select(
        "PassengerId", F.substring_index("PassengerId", "_", 1).alias("Group_ID"), "HomePlanet")
    plain = groups.with_group_stats(rows, ["Group_ID"], ["HomePlanet"])
    salted = groups.with_group_stats(rows, ["Group_ID"], ["HomePlanet"], rows_per_task=20, hot_share=1e-4)
    hot = groups.hot_keys(rows.groupBy("Group_ID").count(), ["Group_ID"], "count", 20, 1e-4).collect()
    assert any(r["Group_ID"] == "0000" for r in hot)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_holdout_is_exact_and_partition_independent(spark, small_dir):
    train = read_table(spark, small_dir, "manifest_train")
    a = selection.holdout_split(train, "PassengerId", 0.2, 42)
    b = selection.holdout_split(train.repartition(7).orderBy(F.rand(3)), "PassengerId", 0.2, 42,
                                rows_per_bucket=100)
    d = train.select("PassengerId").distinct().count()
    assert a.where("part = 'holdout'").count() == math.ceil(0.2 * d)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_holdout_part_needs_no_join_and_matches_the_ranks(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, concat('k', id % 1000)) k")
    units = rows.where("k is not null").distinct()
    ranked = selection.hash_rank(units, "k", 5).selectExpr("k", "if(rank < 201, 'holdout', 'fit') part")
    for least in (1, 100_000):  # the missing key is counted too: 1001 keys
        part = selection.holdout_part(rows, "k", 0.2, 5, rows_per_bucket=least)
        got = units.select("k", part.alias("part"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ranked.collect()))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Window" not in plan
    assert rows.where("k is null").select(part).first()[0] is None


def test_folds_balanced_within_label(spark, small_dir):
    train = read_table(spark, small_dir, "manifest_train")
    folds = selection.stratified_folds(train, "PassengerId", "Transported", 5, 42, rows_per_bucket=50)
    sizes = folds.groupBy("Transported", "fold").count().collect()
    for label in (True, False):
        counts = [r["count"] for r in sizes if r["Transported"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def _newton(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimise C * sum(log-loss) + |w|^2 / 2 with an unpenalised intercept."""
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-a @ w))
        grad = c * a.T @ (p - y) + pen @ w
        hess = c * (a.T * (p * (1 - p))) @ a + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_matches_newton(spark, small_dir):
    coef = {r["term"]: r["coefficient"] for r in modeling.logistic_regression(spark, small_dir).collect()}
    rows = modeling._scaled_linear(read_table(spark, small_dir, "manifest_train")).toPandas()
    w = _newton(rows[features.LINEAR_FEATURES].to_numpy(float), rows["Transported"].to_numpy(float), 1.0)
    got = np.array([coef["intercept"]] + [coef[n] for n in features.LINEAR_FEATURES])
    assert np.allclose(got, w, rtol=1e-4, atol=1e-6), (got, w)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_interaction_model_reaches_the_optimum(spark, small_dir, size):
    tables = os.path.join(os.path.dirname(small_dir), size)
    coef = {r["term"]: r["coefficient"] for r in modeling.logistic_interactions(spark, tables).collect()}
    names = [n for n in coef if n != "intercept"]
    rows = interactions(modeling._scaled_linear(read_table(spark, tables, "manifest_train")), features.LINEAR_FEATURES).toPandas()
    w = _newton(rows[names].to_numpy(float), rows["Transported"].to_numpy(float), 1.0)
    assert np.allclose([coef["intercept"]] + [coef[n] for n in names], w, rtol=1e-4, atol=1e-6)


def test_only_decimal_text_is_a_number(spark):
    # Made-up cabin numbers, most of them no decimal numbers.
    texts = ["12", "012", "12.0", "-3", "12d", "12f", "0x1p3", " 12", "NaN", "inf", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()]
    assert got == [12.0, 12.0, 12.0, -3.0] + [None] * 8


def test_every_level_gets_a_column(spark):
    levels = learn_levels(spark.range(1500).select(F.col("id").cast("string").alias("c")), ["c"])
    assert len(levels["c"]) == 1500


def test_csv_keeps_outer_spaces_and_checks_the_header(spark, tmp_path):
    names = spark.createDataFrame([(" Ann Lee ", 1)], "name string, n int")  # a made-up name
    path = str(tmp_path / "names")
    write_csv(names, path)
    assert read_csv(spark, path, names.schema).collect() == names.collect()
    with pytest.raises(Exception):
        read_csv(spark, path, names.select("n", "name").schema).collect()


def test_csv_round_trip(spark, small_dir, tmp_path):
    train = read_table(spark, small_dir, "manifest_train")
    path = str(tmp_path / "manifest")
    write_csv(train, path)
    with pytest.raises(Exception):
        write_csv(train, path)  # an existing folder is never replaced
    back = read_csv(spark, path, TRAIN_SCHEMA)
    assert back.count() == train.count()
    assert back.exceptAll(train).count() == 0 and train.exceptAll(back).count() == 0


def test_feature_plan_has_no_python_udf(spark, small_dir):
    plan = features.feature_tables(spark, small_dir).features._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tables_dir_from_environment():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_forest_search_on_a_small_grid(spark, small_dir):
    grid = {"n_trees": [3, 6], "max_depth": [None, 4], "min_split": [2, 10], "min_leaf": [1],
            "max_features": ["sqrt", "all"]}
    t = features.feature_tables(spark, small_dir)
    train = t.train
    inputs = [c for c in train.columns if c not in ("PassengerId", "Group_ID", "Transported")]
    folds = selection.stratified_folds(train, "PassengerId", "Transported", 5, 42)
    scores, best, model = modeling.search_forest(train, inputs, folds, grid)
    assert len(scores) == 16 and best in scores
    assert best[5] == max(s[5] for s in scores)
    assert model.getNumTrees == best[0]
    share = train.where("Transported").count() / train.count()
    assert best[5] >= max(share, 1 - share)


def test_key_difference_takes_one_aggregation(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("z",), ("z",), (None,)], "k string")
    found = relational.key_difference(a, b, "k")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("missing", "x"), ("missing", None), ("extra", "z"), ("extra", None)], key=str)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_group_profile_counts_alike_rows_before_expanding_them(spark):
    rows = spark.createDataFrame([("a", "x", None), ("a", "x", None), ("a", "y", "q"), (None, None, "p"), ("b", None, None)], "g string, m string, n string")
    got = groups.group_profile(rows, ["g"], ["m", "n"])
    assert {tuple(r) for r in got.collect()} == {("a", 3, "x", "q"), (None, 1, None, "p"), ("b", 1, None, None)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.index("Generate")  # the deepest step comes last
