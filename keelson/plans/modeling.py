"""Model jobs: the holdout and folds, the baseline random forest (fit, metrics, importances,
answer sheet), the linear study and the searches over model settings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import col, last_token
from keelson.operators import metrics, profile, relational, selection
from keelson.operators.encode import Standardize, interactions, learn_levels
from keelson.operators.impute import FillStats
from keelson.operators.models import Logistic, assembler, fit_logistic, forest, linear_score
from keelson.operators.trees import Forest
from keelson.plans import recipe
from keelson.plans.features import (BASELINE_NUMERIC, INTERACTION_FEATURES, LINEAR_FEATURES,
                                    baseline_pipeline_stages, feature_tables, linear_frame, materialize)
from keelson.plans.recipe import AMOUNTS, KEY
from keelson.session import fresh_dir
from keelson.sources.csv import write_csv
from keelson.sources.tables import LABEL, read_manifests, read_table

SEED = 42
EARLIER_ACCURACY = 0.7395
C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the distinct labelled ids."""
    return selection.holdout_split(read_table(spark, tables_dir, "manifest_train"), KEY, 0.2, SEED)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five label-balanced folds of the distinct labelled ids."""
    return selection.stratified_folds(read_table(spark, tables_dir, "manifest_train"), KEY, LABEL, 5, SEED)


# --- baseline forest -------------------------------------------------------------------------

@dataclass
class ForestRun:
    model: PipelineModel
    inputs: list[str]
    scored: DataFrame  # one row per distinct labelled id: part, label, prediction, probability


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", col(LABEL).cast("double"))


def baseline_model(fit_rows: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The baseline pipeline (fills, one-hot, 100 trees of depth 10, seed 42) fitted on ``fit_rows``, and the
    names of the forest's inputs."""
    fill, encode = baseline_pipeline_stages()
    fill_model = fill.fit(fit_rows)
    enc_model = encode.fit(fill_model.transform(fit_rows))
    inputs = BASELINE_NUMERIC + enc_model.output_names
    trees = baseline_forest(inputs).fit(enc_model.transform(fill_model.transform(fit_rows)))
    return PipelineModel(stages=[fill_model, enc_model, trees]), inputs


def baseline_forest(inputs: list[str]) -> Forest:
    """The forest with the baseline's settings, over other columns."""
    return Forest(inputCols=inputs, numTrees=100, maxDepth=10, seed=SEED)


def fit_baseline_forest(train: DataFrame) -> ForestRun:
    """Fit the baseline pipeline on the fit part of the holdout split, and score every distinct labelled id."""
    part = selection.holdout_part(train, KEY, 0.2, SEED)
    rows = train.select(KEY, *recipe.RAW_FEATURES, LABEL, part.alias("part")).where(col(KEY).isNotNull())
    rows = materialize(with_label(rows))
    model, inputs = baseline_model(rows.where(col("part") == "fit"))
    scored = predict_once(model, rows, [LABEL], ["probability"]).select(KEY, part.alias("part"), LABEL, "prediction", "probability")
    return ForestRun(model, inputs, scored)


def predict_once(model: PipelineModel, rows: DataFrame, keep: list[str], outputs: list[str]) -> DataFrame:
    """The key, the columns in ``keep``, a boolean ``prediction`` and other ``outputs`` of the model, once per distinct
    key. Copies are dropped after scoring, when a row is a few numbers that Spark can hash and need not sort."""
    return model.transform(rows).select(KEY, *keep, (F.col("prediction") == 1.0).alias("prediction"), *outputs).dropDuplicates([KEY])


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and holdout passengers with their label and the baseline forest's prediction."""
    return fit_baseline_forest(read_table(spark, tables_dir, "manifest_train")).scored.drop("probability")


def holdout_forest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forest accuracy on the fit and holdout parts."""
    run = fit_baseline_forest(read_table(spark, tables_dir, "manifest_train"))
    return metrics.accuracy(run.scored, LABEL, "prediction", by=["part"]).select("part", "rows", "accuracy")


def holdout_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking curves of the baseline forest on the holdout passengers, with the areas under them."""
    run = fit_baseline_forest(read_table(spark, tables_dir, "manifest_train"))
    return metrics.ranking_curves(run.scored.where(col("part") == "holdout"), LABEL, "probability")


def importances(spark: SparkSession, run: ForestRun, k: int = 15) -> DataFrame:
    """The forest's ``k`` largest impurity importances with feature names."""
    pairs = spark.createDataFrame(list(run.model.stages[-1].importances.items()), "feature string, importance double")
    return relational.top_k(pairs, [F.desc("importance"), F.asc("feature")], k) \
        .select("rank", "feature", "importance")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline forest's 15 most important features."""
    return importances(spark, fit_baseline_forest(read_table(spark, tables_dir, "manifest_train")))


def predict_unlabelled(run: ForestRun, test: DataFrame) -> DataFrame:
    """One prediction per distinct unlabelled id."""
    return predict_once(run.model, test.select(KEY, *recipe.RAW_FEATURES), [], []).withColumnRenamed("prediction", LABEL)


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer sheet for the unlabelled manifest, also written as headed CSV."""
    train, test = read_manifests(spark, tables_dir)
    answers = materialize(predict_unlabelled(fit_baseline_forest(train), test))
    write_csv(answers, fresh_dir(spark, "answers"))
    return answers


def baseline_forest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: summaries of the labelled manifest, one seeded forest fit, its metrics and
    importances, and the answer sheet. Every table is written under one run folder."""
    out = fresh_dir(spark, "forest-run")
    train, test = read_manifests(spark, tables_dir)
    summaries = {
        "crosstab_share": profile.crosstab_share(train, "CryoSleep", LABEL, [False, True], ["share_false", "share_true"]),
        "density_by_class": profile.density_by_class(train, "Age", LABEL),
        "count_by_category": profile.count_by_category(train.select(recipe.cabin_fields()[2], LABEL),
                                                       ["Cabin_Side", LABEL]),
        "correlation_matrix": profile.correlation_matrix(train, ["Age"] + AMOUNTS),
    }
    run = fit_baseline_forest(train)
    scored = materialize(run.scored)
    holdout = scored.where(col("part") == "holdout")
    summaries.update({
        "accuracy": metrics.accuracy(scored, LABEL, "prediction", by=["part"]),
        "confusion_matrix": metrics.confusion_matrix(holdout, LABEL, "prediction"),
        "classification_report": metrics.classification_report(holdout, LABEL, "prediction"),
        "feature_importance": importances(spark, run),
    })
    for name, table in summaries.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    answers = materialize(predict_unlabelled(run, test))
    write_csv(answers, f"{out}/answers")
    return answers


# --- linear models ---------------------------------------------------------------------------

def _coefficients(spark: SparkSession, model, names: list[str]) -> DataFrame:
    values = [("intercept", float(model.intercept))]
    values += [(n, model.coefficients[n]) for n in names]
    return spark.createDataFrame(values, "term string, coefficient double")


def _fit_logistic(rows: DataFrame, names: list[str], C: float = 1.0):
    return Logistic(inputCols=names, labelCol=LABEL, C=C).fit(rows)


def _scaled_linear(train: DataFrame) -> DataFrame:
    lin = linear_frame(train)
    return Standardize(inputCols=LINEAR_FEATURES).fit(lin).transform(lin)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the C = 1 logistic model on the six scaled linear features."""
    rows = materialize(_scaled_linear(read_table(spark, tables_dir, "manifest_train")))
    return _coefficients(spark, _fit_logistic(rows, LINEAR_FEATURES), LINEAR_FEATURES)


def logistic_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the C = 1 logistic model on the 21 scaled features and products."""
    rows = materialize(interactions(_scaled_linear(read_table(spark, tables_dir, "manifest_train")),
                                    LINEAR_FEATURES))
    return _coefficients(spark, _fit_logistic(rows, INTERACTION_FEATURES), INTERACTION_FEATURES)


def search_c(rows: DataFrame, names: list[str], folds: DataFrame, grid=C_GRID, k: int = 5) -> DataFrame:
    """Mean fold accuracy of the logistic model for each C; ``best`` marks the highest, ties
    to the first listed. All models are fitted together, and one pass scores them on their folds."""
    data = materialize(rows.select(KEY, LABEL, *names).join(folds.select(KEY, "fold"), KEY))
    settings = [(c, f) for c in grid for f in range(k)]
    models = fit_logistic(data, names, LABEL, settings, fold="fold")
    hits = [F.avg(F.when(F.col("fold") == f, ((linear_score(w, names) > 0) == col(LABEL)).cast("double"))).alias(f"h{i}")
            for i, ((_, f), w) in enumerate(zip(settings, models))]
    found = [h or 0.0 for h in data.agg(*hits).first()]
    scores = [sum(found[i * k: i * k + k]) / k for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    return rows.sparkSession.createDataFrame([(float(c), float(s), i == best) for i, (c, s) in enumerate(zip(grid, scores))],
                                             "c double, mean_accuracy double, best boolean")


def tune_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of the interaction logistic model for six values of C."""
    train = read_table(spark, tables_dir, "manifest_train")
    rows = interactions(_scaled_linear(train), LINEAR_FEATURES)
    folds = selection.stratified_folds(train, KEY, LABEL, 5, SEED)
    return search_c(rows, INTERACTION_FEATURES, folds)


def logistic_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and interaction logistic models scored on the holdout, and the C search on the
    fit part; scaling uses the fit part's mean and deviation."""
    train = read_table(spark, tables_dir, "manifest_train")
    part = selection.holdout_part(train, KEY, 0.2, SEED)
    lin = materialize(linear_frame(train).withColumn("part", part).where(col(KEY).isNotNull()))
    fit_rows = lin.where(col("part") == "fit")
    scaler = Standardize(inputCols=LINEAR_FEATURES).fit(fit_rows)
    scaled = interactions(scaler.transform(lin), LINEAR_FEATURES)
    fit_scaled, hold_scaled = scaled.where(col("part") == "fit"), scaled.where(col("part") == "holdout")
    hold_ids = hold_scaled.dropDuplicates([KEY])
    out = []
    for name, names in (("plain", LINEAR_FEATURES), ("interactions", INTERACTION_FEATURES)):
        model = _fit_logistic(fit_scaled, names)
        acc = metrics.accuracy(model.transform(hold_ids), LABEL, F.col("prediction") == 1).first()["accuracy"]
        out.append((name, 1.0, float(acc), float(acc) - EARLIER_ACCURACY))
    folds = selection.stratified_folds(fit_scaled, KEY, LABEL, 5, SEED)
    search = search_c(fit_scaled, INTERACTION_FEATURES, folds).where("best").first()
    out.append(("tuned", float(search["c"]), float(search["mean_accuracy"]), None))
    return spark.createDataFrame(out, "model string, c double, accuracy double, gain double")


# --- saved models ----------------------------------------------------------------------------

def linear_preparation(train: DataFrame, keep: tuple[str, ...] = ()) -> list:
    """Fitted stages that make the six linear features of raw manifest rows; the columns in ``keep`` stay. The
    median age and the cabin sides that have a column of their own come from ``train``."""
    sides = learn_levels(train.select(last_token("Cabin").alias("side")), ["side"])["side"][1:]
    spent = " + ".join(f"coalesce({a}, 0)" for a in AMOUNTS)
    dummies = ", ".join(f"int({f'side = {side!r}' if side in sides else 'false'}) CabinSide_{side}" for side in ("S", "Unknown"))
    features = SQLTransformer(statement=f"""
        SELECT {", ".join((KEY, *keep))}, Age, int(coalesce(CryoSleep, false)) CryoSleep, int(coalesce(Age <= 5, false)) IsToddler, {spent} TotalSpend, {dummies}
        FROM (SELECT *, coalesce(substring_index(Cabin, '/', -1), 'Unknown') side FROM __THIS__)""")
    return [FillStats(medianCols=["Age"]).fit(train), features]


def linear_pipeline(train: DataFrame) -> PipelineModel:
    """The C = 1 logistic model on the six linear features as a pipeline over raw manifest rows, its scaling
    learned from ``train`` too."""
    rows = materialize(linear_frame(train))
    scaler = Standardize(inputCols=LINEAR_FEATURES).fit(rows)
    model = _fit_logistic(materialize(scaler.transform(rows)), LINEAR_FEATURES)
    return PipelineModel(stages=[*linear_preparation(train), scaler, model])


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models fitted, saved with their preparation, loaded again, and applied to the unlabelled manifest:
    the probabilities before and after. The loaded forest's answers are written as a CSV answer sheet."""
    out = fresh_dir(spark, "models")
    train, test = read_manifests(spark, tables_dir)
    fitted = {"forest": fit_baseline_forest(train).model, "logistic": linear_pipeline(train)}
    passengers = materialize(test.dropDuplicates([KEY]))
    scores = passengers.select(KEY)
    for name, model in fitted.items():
        model.save(f"{out}/{name}")
        for state, m in (("fitted", model), ("loaded", PipelineModel.load(f"{out}/{name}"))):
            scores = scores.join(m.transform(passengers).select(KEY, F.col("probability").alias(f"{name}_{state}")), KEY)
    scores = materialize(scores)
    answers = scores.select(KEY, (F.col("forest_loaded") > 0.5).alias(LABEL))
    write_csv(answers, f"{out}/answers", replace=True)
    return scores


# --- forest search ---------------------------------------------------------------------------

FOREST_GRID = {
    "n_trees": list(range(300, 1000, 50)),
    "max_depth": [None, 10, 20],
    "min_split": [2, 5, 10],
    "min_leaf": [1, 2, 4],
    "max_features": ["sqrt", "log2", "all"],
}


def search_forest(data: DataFrame, inputs: list[str], folds: DataFrame, grid=FOREST_GRID,
                  k: int = 5, seed: int = SEED):
    """Mean k-fold accuracy of every setting in ``grid``; returns ``(scores, best, model)``.

    Settings that map to the same MLlib parameters share their fits, and the tree-count axis
    costs one fit: the forest of ``t`` trees is the first ``t`` trees of the largest forest
    fitted with the same seed and settings, scored together in one pass over each fold.
    Every fit is seeded; the winner (highest score, ties to the earliest setting in grid order)
    is refitted on all rows.
    """
    from itertools import product

    from keelson.operators.models import features_per_split, min_instances, tree_prefix_accuracy

    rows = materialize(assembler(inputs).transform(with_label(data)).join(folds.select(KEY, "fold"), KEY)
                       .select(KEY, "fold", "label", "features"))
    n = len(inputs)
    trees = sorted(grid["n_trees"])
    by_params: dict[tuple, dict[int, float]] = {}
    for depth, split, leaf, mf in product(grid["max_depth"], grid["min_split"], grid["min_leaf"], grid["max_features"]):
        params = (depth, min_instances(split, leaf), features_per_split(mf, n))
        if params in by_params:
            continue
        per_fold = []
        for f in range(k):
            rf = forest(trees[-1], depth, split, leaf, mf, n, seed)
            model = rf.fit(rows.where(F.col("fold") != f))
            acc = tree_prefix_accuracy(model, rows.where(F.col("fold") == f), trees).collect()
            per_fold.append({r["n_trees"]: r["accuracy"] for r in acc})
        by_params[params] = {t: sum(p[t] for p in per_fold) / k for t in trees}
    scores = []
    for t, depth, split, leaf, mf in product(grid["n_trees"], grid["max_depth"], grid["min_split"],
                                             grid["min_leaf"], grid["max_features"]):
        params = (depth, min_instances(split, leaf), features_per_split(mf, n))
        scores.append((t, depth, split, leaf, mf, by_params[params][t]))
    best = max(range(len(scores)), key=lambda i: (scores[i][5], -i))
    t, depth, split, leaf, mf, _ = scores[best]
    model = forest(t, depth, split, leaf, mf, n, seed).fit(rows)
    return scores, scores[best], model


def tune_forest_on(spark: SparkSession, tables_dir: str, grid=FOREST_GRID) -> DataFrame:
    """The winning forest setting over ``grid`` on the training feature table, with its mean
    fold accuracy; the winner is refitted on all training rows."""
    train = feature_tables(spark, tables_dir, persist=True).train
    inputs = [c for c in train.columns if c not in (KEY, "Group_ID", LABEL)]
    folds = selection.stratified_folds(train, KEY, LABEL, 5, SEED)
    _, best, _ = search_forest(train, inputs, folds, grid)
    t, depth, split, leaf, mf, score = best
    return spark.createDataFrame([(int(t), depth, int(split), int(leaf), str(mf), float(score))],
                                 "n_trees int, max_depth int, min_split int, min_leaf int, "
                                 "max_features string, mean_accuracy double")
