"""Jobs over the raw manifests: field parsing, single-step fills, projections, frequency
tables, correlations, densities and profiles. Each job is a function ``(spark, tables_dir)``
returning a DataFrame; ``tables_dir`` holds one Parquet file per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import (bool_to_int, bool_to_text, col, flag, key_prefix, last_token,
                                       row_total)
from keelson.operators import metrics, profile, relational
from keelson.operators.encode import OneHot
from keelson.operators.groups import fill_group_mode as group_mode_fill
from keelson.operators.groups import group_size as attach_group_size
from keelson.operators.impute import FillStats
from keelson.operators.impute import fill_constant as constant_fill
from keelson.operators.impute import fill_where as rule_fill
from keelson.plans import recipe
from keelson.plans.recipe import AMOUNTS, KEY, age_band, asleep, cabin_fields
from keelson.session import fresh_dir
from keelson.sources.csv import write_csv
from keelson.sources.tables import LABEL, read_table


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_train")


def _test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_test")


def age_band_transport_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share transported per age band, missing ages taking the training median."""
    train = _train(spark, tables_dir)
    filled = FillStats(medianCols=["Age"]).fit(train).transform(train)
    return (filled.groupBy(age_band().alias("Age_Group"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(col(LABEL)).alias("transported"))
            .select("Age_Group", "rows", "transported", (F.col("transported") / F.col("rows")).alias("share")))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deck, number and side of each cabin string."""
    return _train(spark, tables_dir).select(KEY, "Cabin", *cabin_fields())


def key_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel-group id: the part of the passenger id before the first underscore."""
    return _train(spark, tables_dir).select(KEY, key_prefix(KEY).alias("Group_ID"))


def last_token_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabin side as the last slash-separated token, 'Unknown' without a cabin."""
    return _train(spark, tables_dir).select(KEY, last_token("Cabin").alias("CabinSide"))


def row_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of the five amenity amounts, missing amounts counted as 0."""
    return _train(spark, tables_dir).select(KEY, row_total(AMOUNTS).alias("Total_Spending"))


def group_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of manifest rows in each passenger's travel group."""
    rows = _train(spark, tables_dir).select(KEY, key_prefix(KEY).alias("Group_ID"))
    return attach_group_size(rows, ["Group_ID"], "Group_Size")


def threshold_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travelling alone, having spent anything, aged five or under."""
    rows = _train(spark, tables_dir).select(KEY, "Age", *AMOUNTS, key_prefix(KEY).alias("Group_ID"))
    sized = attach_group_size(rows, ["Group_ID"], "Group_Size")
    return sized.select(KEY, flag(col("Group_Size") == 1).alias("Is_Alone"),
                        flag(row_total(AMOUNTS) > 0).alias("Has_Spent"),
                        flag(col("Age") <= 5).alias("Is_Child"))


def bin_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-closed age bands, lowest edge included; out-of-range ages get no band."""
    return _train(spark, tables_dir).select(KEY, "Age", age_band().alias("Age_Group"))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booleans as 0/1 and the label as an integer and as text."""
    return _train(spark, tables_dir).select(
        KEY, bool_to_int("CryoSleep").alias("CryoSleep"), bool_to_int("VIP").alias("VIP"),
        bool_to_int(LABEL).alias("Transported_int"), bool_to_text(LABEL).alias("Transported_text"))


def fill_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amenity amounts become 0 only for passengers known to be asleep."""
    rows = _train(spark, tables_dir).select(KEY, "CryoSleep", *AMOUNTS)
    return rule_fill(rows, asleep(), AMOUNTS, 0.0)


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unconditional fill: amounts with 0, cryosleep with false."""
    rows = _train(spark, tables_dir).select(KEY, "CryoSleep", *AMOUNTS)
    return constant_fill(rows, {**{a: 0.0 for a in AMOUNTS}, "CryoSleep": False})


def fill_group_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing planet and destination take the travel group's most frequent value."""
    rows = _train(spark, tables_dir).select(KEY, key_prefix(KEY).alias("Group_ID"), "HomePlanet", "Destination")
    return group_mode_fill(rows, ["Group_ID"], ["HomePlanet", "Destination"])


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten raw model features, the key and the label; cabin and name dropped."""
    keep = [KEY] + recipe.RAW_FEATURES + [LABEL, "Cabin", "Name"]
    return relational.select_columns(_train(spark, tables_dir), keep, drop=["Cabin", "Name", "Ticket"])


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sleepers with a cabin, a plausible age and one of two destinations."""
    df = _train(spark, tables_dir)
    return df.where(col("CryoSleep") & col("Cabin").isNotNull() & col("Age").between(0, 120)
                    & col("Destination").isin("TRAPPIST-1e", "55 Cancri e"))


def union_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both manifests stacked by name with a split tag."""
    return recipe.union_splits(_train(spark, tables_dir), _test(spark, tables_dir))


def key_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from, or extra in, the answer-sheet template."""
    template = read_table(spark, tables_dir, "submission_template")
    return relational.key_difference(_test(spark, tables_dir), template, KEY)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 passengers with the largest total spending."""
    totals = _train(spark, tables_dir).select(KEY, row_total(AMOUNTS).alias("Total_Spending")).distinct()
    return relational.top_k(totals, [F.desc("Total_Spending"), F.asc(KEY)], 15)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five labelled rows in passenger-key order."""
    return relational.preview_rows(_train(spark, tables_dir), KEY, 5)


def crosstab_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label within each cryosleep state."""
    return profile.crosstab_share(_train(spark, tables_dir), "CryoSleep", LABEL, [False, True],
                                  ["share_false", "share_true"])


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled passengers by cabin side and label."""
    sides = _train(spark, tables_dir).select(cabin_fields()[2], LABEL)
    return profile.count_by_category(sides, ["Cabin_Side", LABEL])


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage per label value."""
    return profile.class_distribution(_train(spark, tables_dir), LABEL)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of age and the amenity amounts, strict lower triangle."""
    return profile.correlation_matrix(_train(spark, tables_dir), ["Age"] + AMOUNTS)


def density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of age per label on a 200-point grid."""
    return profile.density_by_class(_train(spark, tables_dir), "Age", LABEL, 200)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest column: position, role, rows, nulls and numeric range."""
    return profile.table_profile(_train(spark, tables_dir))


def _cryo_prediction() -> "F.Column":
    return flag(col("CryoSleep"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of predicting transport from cryosleep alone."""
    return metrics.accuracy(_train(spark, tables_dir), LABEL, _cryo_prediction())


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the cryosleep rule, zero cells included."""
    return metrics.confusion_matrix(_train(spark, tables_dir), LABEL, _cryo_prediction())


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the cryosleep rule."""
    return metrics.classification_report(_train(spark, tables_dir), LABEL, _cryo_prediction())


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of two rule predictors and their gain over the earlier 0.7395."""
    preds = {"cryo": _cryo_prediction(),
             "cryo_or_toddler": _cryo_prediction() | flag(col("Age") <= 5)}
    return metrics.compare_models(_train(spark, tables_dir), LABEL, preds, 0.7395)


def one_hot_drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabin side token one-hot encoded without its first sorted level."""
    sides = _train(spark, tables_dir).select(KEY, last_token("Cabin").alias("CabinSide"))
    return OneHot(inputCols=["CabinSide"], dropFirst=True).fit(sides).transform(sides)


def one_hot_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planet and destination one-hot over the levels of both manifests."""
    both = recipe.union_splits(_train(spark, tables_dir), _test(spark, tables_dir)).select(
        recipe.SPLIT, KEY, "HomePlanet", "Destination")
    return OneHot(inputCols=["HomePlanet", "Destination"]).fit(both).transform(both)


def one_hot_ignore_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planet and destination one-hot with training levels only, applied to the test manifest."""
    cols = ["HomePlanet", "Destination"]
    model = OneHot(inputCols=cols).fit(_train(spark, tables_dir).select(*cols))
    return model.transform(_test(spark, tables_dir).select(KEY, *cols))


def write_answer_sheet(df: DataFrame, path: str) -> DataFrame:
    """Write ``(PassengerId, Transported)`` as a headed CSV answer sheet (True/False) to the folder ``path``,
    in place of an earlier one, and read the files back as text."""
    write_csv(df.select(KEY, LABEL), path, replace=True)
    spark = df.sparkSession
    return spark.read.schema(f"{KEY} string, {LABEL} string").option("header", "true").csv(path)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer-sheet template written as headed CSV and read back as text."""
    template = read_table(spark, tables_dir, "submission_template")
    return write_answer_sheet(template, fresh_dir(spark, "answer-sheet"))


def manifest_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each raw model feature of the unlabelled manifest lies from the training manifest."""
    categories = [c for c in recipe.RAW_FEATURES if c not in ["Age", *AMOUNTS]]
    shift = profile.distribution_shift(_train(spark, tables_dir), _test(spark, tables_dir), categories, ["Age", *AMOUNTS])
    return shift.withColumnsRenamed({"old_nulls": "train_nulls", "new_nulls": "test_nulls"})
