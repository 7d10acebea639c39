"""Feature jobs: the model-ready tables, their export gate, the fill statistics, the linear and
baseline feature sets, and statistics read off the processed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import col, flag, last_token, row_total
from keelson.operators import checks, profile, relational
from keelson.operators.encode import OneHot, Standardize, interaction_pairs, interactions, one_hot_decode
from keelson.operators.impute import FillStats, fill_constant, fill_statistics
from keelson.plans import recipe
from keelson.plans.recipe import AMOUNTS, KEY, SPLIT
from keelson.session import fresh_dir
from keelson.sources.csv import write_csv
from keelson.sources.tables import LABEL, read_manifests, read_table

EXPECTED_COLUMNS = {"train": 39, "test": 38}
LINEAR_FEATURES = ["Age", "CryoSleep", "IsToddler", "TotalSpend", "CabinSide_S", "CabinSide_Unknown"]
BASELINE_NUMERIC = ["Age"] + AMOUNTS
BASELINE_CATEGORIES = ["HomePlanet", "CryoSleep", "Destination", "VIP"]
BOOLEAN_ROLE = ["CryoSleep", "VIP", "Is_Alone", "Has_Spent", "Is_Child"]


@dataclass
class FeatureTables:
    """Both raw manifests and the processed table built from them (tagged by split)."""

    raw_train: DataFrame
    raw_test: DataFrame
    features: DataFrame

    @property
    def train(self) -> DataFrame:
        return recipe.split_tables(self.features)[0]

    @property
    def test(self) -> DataFrame:
        return recipe.split_tables(self.features)[1]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and go on from there, so a lost executor never
    forces the whole pipeline to rerun, and later passes read only the columns they need."""
    folder = fresh_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def feature_tables(spark: SparkSession, tables_dir: str, persist: bool = False) -> FeatureTables:
    train, test = read_manifests(spark, tables_dir)
    features, _, _ = recipe.build_features(train, test, cut=materialize if persist else None)
    if persist:
        features = materialize(features)
    return FeatureTables(train, test, features)


def gate(tables: FeatureTables) -> DataFrame:
    """Shape checks on the processed tables; raises when a cell is NULL or the test columns
    differ from the training columns without the label."""
    shape = checks.check_shape({"train": tables.raw_train, "test": tables.raw_test},
                               {"train": tables.train, "test": tables.test}, EXPECTED_COLUMNS, LABEL)
    bad = shape.where(F.col("subject").isin("nulls", "column order") & ~F.col("passed")).collect()
    if bad:
        raise ValueError("feature tables failed the export gate: "
                         + "; ".join(f"{r['split']} {r['subject']}: {r['violations']}" for r in bad))
    return shape


def export_features(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> FeatureTables:
    """Build, checkpoint, gate, then write ``train`` and ``test`` under ``out_dir``."""
    tables = feature_tables(spark, tables_dir, persist=True)
    gate(tables)
    for name, table in (("train", tables.train), ("test", tables.test)):
        path = f"{out_dir.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(table, path)
        else:
            table.write.mode("errorifexists").parquet(path)
    return tables


def feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both manifests as model-ready rows, gated and written; returns the tagged table."""
    return export_features(spark, tables_dir, fresh_dir(spark, "features")).features


def export_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the feature columns, gate them and write both tables as headed CSV; returns the
    shape checks that passed the gate."""
    tables = export_features(spark, tables_dir, fresh_dir(spark, "features-csv"), fmt="csv")
    return checks.check_shape({"train": tables.raw_train, "test": tables.raw_test},
                              {"train": tables.train, "test": tables.test}, EXPECTED_COLUMNS, LABEL)


def _pre_stat_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "manifest_train")
    return recipe.pre_statistics(train, ["Group_ID"])


def fit_fill_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians and modes of the training rows after the rule and group fills."""
    return fill_statistics(_pre_stat_train(spark, tables_dir), recipe.MEDIAN_COLS, recipe.MODE_COLS)


def approx_fill_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics with approximate medians (rank error under 1/2000)."""
    return fill_statistics(_pre_stat_train(spark, tables_dir), recipe.MEDIAN_COLS, recipe.MODE_COLS,
                           approx_accuracy=2000)


def apply_fill_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both manifests after every fill, training statistics applied to both splits."""
    train, test = read_manifests(spark, tables_dir)
    both = recipe.pre_statistics(recipe.union_splits(train, test), [SPLIT, "Group_ID"])
    model = recipe.fill_stats().fit(both.where(col(SPLIT) == "train"))
    out = ["split", KEY, "HomePlanet", "CryoSleep", "Destination", "Age", "VIP"] + AMOUNTS + [
        "Cabin_Deck", "Cabin_Num", "Cabin_Side", "Group_Size"]
    return model.transform(both).select(*[col(c) for c in out])


def linear_frame(df: DataFrame) -> DataFrame:
    """The six linear features of a manifest; age filled with this table's own median."""
    filled = FillStats(medianCols=["Age"]).fit(df).transform(df)
    rows = fill_constant(filled, {"CryoSleep": False}).select(
        KEY, LABEL if LABEL in df.columns else F.lit(None).cast("boolean").alias(LABEL),
        col("Age"), col("CryoSleep").cast("int").alias("CryoSleep"),
        flag(col("Age") <= 5).cast("int").alias("IsToddler"),
        row_total(AMOUNTS).alias("TotalSpend"), last_token("Cabin").alias("CabinSide"))
    sides = OneHot(inputCols=["CabinSide"], dropFirst=True).fit(rows).transform(rows)
    for name in ("CabinSide_S", "CabinSide_Unknown"):
        if name not in sides.columns:
            sides = sides.withColumn(name, F.lit(0))
    return sides.select(KEY, LABEL, *LINEAR_FEATURES)


def linear_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_frame(read_table(spark, tables_dir, "manifest_train")).drop(LABEL)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six linear features as z-scores over the table."""
    lin = linear_features(spark, tables_dir)
    return Standardize(inputCols=LINEAR_FEATURES).fit(lin).transform(lin)


def interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled linear features and their 15 pairwise products."""
    return interactions(standardize(spark, tables_dir), LINEAR_FEATURES)


INTERACTION_FEATURES = LINEAR_FEATURES + [n for _, _, n in interaction_pairs(LINEAR_FEATURES)]


def baseline_pipeline_stages():
    """Median fill of six numbers, mode fill then one-hot of four categories."""
    fill = FillStats(medianCols=BASELINE_NUMERIC, modeCols=BASELINE_CATEGORIES)
    encode = OneHot(inputCols=BASELINE_CATEGORIES)
    return [fill, encode]


def baseline_frame(fit_rows: DataFrame, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Baseline features of ``rows`` with statistics and levels fitted on ``fit_rows``."""
    fill, encode = baseline_pipeline_stages()
    fill_model = fill.fit(fit_rows)
    enc_model = encode.fit(fill_model.transform(fit_rows))
    out = enc_model.transform(fill_model.transform(rows))
    return out, BASELINE_NUMERIC + enc_model.output_names


def baseline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline features of both manifests, fitted on the labelled rows."""
    train, test = read_manifests(spark, tables_dir)
    both = recipe.union_splits(train, test)
    out, names = baseline_frame(train, both)
    return out.select(SPLIT, KEY, *[col(n) for n in names])


def one_hot_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deck and side recovered from the training table's one-hot columns."""
    train = feature_tables(spark, tables_dir).train
    return train.select(KEY, one_hot_decode(train, "Cabin_Deck_", "Cabin_Deck"),
                        one_hot_decode(train, "Cabin_Side_", "Cabin_Side"))


def label_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label percentages within each cabin side of the training table."""
    train = feature_tables(spark, tables_dir).train
    sides = train.select(one_hot_decode(train, "Cabin_Side_", "Cabin_Side"), LABEL)
    return profile.label_rate_by_group(sides, "Cabin_Side", LABEL)


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of total spending with the label in the training table."""
    return profile.target_correlation(feature_tables(spark, tables_dir).train, ["Total_Spending"], LABEL)


def report_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role, NULL count and range of each training feature, one role per column."""
    train = feature_tables(spark, tables_dir).train
    cols = [c for c in train.columns if c not in (KEY, "Group_ID", LABEL)]
    roles = {c: ("boolean" if c in BOOLEAN_ROLE else
                 "one-hot" if any(c.startswith(p + "_") for p in recipe.ONE_HOT_GROUPS) else "numeric")
             for c in cols}
    return profile.null_profile(train.select(*[col(c) for c in cols]), roles)


def align_on_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and processed training rows paired on the passenger key."""
    tables = feature_tables(spark, tables_dir)
    return relational.align_on_key(tables.raw_train, tables.train, KEY, [LABEL])
