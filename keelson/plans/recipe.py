"""The passenger recipe: the column roles of the manifest and the feature steps built on the
generic operators. This is the only module that names passenger columns.

Order matters. Cabin and group fields are parsed first; the rule fill (sleepers spend
nothing) and the group-mode fill run before the training statistics are learned, so their
results feed the medians and modes; derived features come last. Group size and group modes
are computed within each split, keyed by ``(split, Group_ID)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import (bool_to_int, col, flag, key_prefix, parse_number,
                                       right_closed_bins, row_total, split_parts, truncate_to_long)
from keelson.operators.encode import OneHot, OneHotModel
from keelson.operators.groups import fill_group_mode
from keelson.operators.impute import FillStats, FillStatsModel, fill_where
from keelson.sources.tables import LABEL

KEY = "PassengerId"
SPLIT = "split"
AMOUNTS = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
MEDIAN_COLS = ["Age"] + AMOUNTS + ["Cabin_Num", "Group_Size"]
MODE_COLS = ["HomePlanet", "Destination", "Cabin_Deck", "Cabin_Side", "CryoSleep", "VIP"]
GROUP_FILL_COLS = ["HomePlanet", "Destination"]
ONE_HOT_COLS = ["HomePlanet", "Destination", "Cabin_Deck", "Cabin_Side", "Age_Group"]
BOOL_COLS = ["CryoSleep", "VIP"]
FLAG_COLS = ["Is_Alone", "Has_Spent", "Is_Child"]
DROP_COLS = ["Cabin", "Name"]
RAW_FEATURES = ["HomePlanet", "CryoSleep", "Destination", "Age", "VIP"] + AMOUNTS

# Age bands: right-closed intervals with the lowest edge included.
AGE_EDGES = [0, 5, 12, 18, 35, 55, 120]
AGE_LABELS = ["0-5", "6-12", "13-18", "19-35", "36-55", "55+"]

# Dummy prefixes of the processed tables, used by the checks.
ONE_HOT_GROUPS = {
    "HomePlanet": ["Earth", "Europa", "Mars"],
    "Destination": ["55_Cancri_e", "PSO_J318_5_22", "TRAPPIST_1e"],
    "Cabin_Deck": ["A", "B", "C", "D", "E", "F", "G", "T"],
    "Cabin_Side": ["P", "S"],
    "Age_Group": ["0_5", "6_12", "13_18", "19_35", "36_55", "55_"],
}


def cabin_fields(cabin: str | Column = "Cabin") -> list[Column]:
    """Deck, number and side of a ``deck/num/side`` cabin string."""
    deck, num, side = split_parts(cabin, "/", 3)
    return [deck.alias("Cabin_Deck"), parse_number(num).alias("Cabin_Num"), side.alias("Cabin_Side")]


def age_band(age: str | Column = "Age") -> Column:
    return right_closed_bins(age, AGE_EDGES, AGE_LABELS)


def total_spending() -> Column:
    return row_total(AMOUNTS)


def asleep() -> Column:
    return col("CryoSleep") == F.lit(True)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both manifests by column name with a ``split`` tag; the absent label is NULL."""
    return (train.withColumn(SPLIT, F.lit("train"))
            .unionByName(test.withColumn(SPLIT, F.lit("test")), allowMissingColumns=True))


def parse(df: DataFrame) -> DataFrame:
    """Raw columns plus cabin deck, number and side and the travel-group id."""
    return df.select(*[col(c) for c in df.columns], *cabin_fields(), key_prefix(KEY).alias("Group_ID"))


def group_fill(df: DataFrame, keys: list[str], **attach_options) -> DataFrame:
    """Group size and the group-mode fill of planet and destination, from one aggregation."""
    return fill_group_mode(df, keys, GROUP_FILL_COLS, size_col="Group_Size", **attach_options)


def pre_statistics(df: DataFrame, keys: list[str], **attach_options) -> DataFrame:
    """Every step before the training statistics: parse, group size, rule fill, group fill."""
    parsed = parse(df)
    rule_filled = fill_where(parsed, asleep(), AMOUNTS, 0.0)
    return group_fill(rule_filled, keys, **attach_options)


def fill_stats() -> FillStats:
    return FillStats(medianCols=MEDIAN_COLS, modeCols=MODE_COLS)


def derive(df: DataFrame) -> DataFrame:
    """Flags, totals, bands and casts after imputation, in output order, before encoding."""
    lead = [c for c in df.columns if c not in DROP_COLS + ["Cabin_Deck", "Cabin_Num", "Cabin_Side",
                                                           "Group_ID", "Group_Size"]]
    out = []
    for c in lead:
        out.append(bool_to_int(c).alias(c) if c in BOOL_COLS else col(c))
    total = total_spending()
    out += [
        col("Cabin_Deck"), truncate_to_long("Cabin_Num").alias("Cabin_Num"), col("Cabin_Side"),
        col("Group_ID"), col("Group_Size"),
        bool_to_int(col("Group_Size") == 1).alias("Is_Alone"),
        total.alias("Total_Spending"),
        bool_to_int(flag(total > 0)).alias("Has_Spent"),
        bool_to_int(flag(col("Age") <= 5)).alias("Is_Child"),
        age_band().alias("Age_Group"),
    ]
    return df.select(*out)


def feature_order(df: DataFrame) -> DataFrame:
    """Processed column order: split, key, the kept raw columns, label, derived fields, dummies."""
    head = [SPLIT, KEY, "CryoSleep", "Age", "VIP"] + AMOUNTS + [LABEL, "Cabin_Num", "Group_ID",
                                                              "Group_Size", "Is_Alone", "Total_Spending",
                                                              "Has_Spent", "Is_Child"]
    head = [c for c in head if c in df.columns]
    rest = [c for c in df.columns if c not in head]
    return df.select(*[col(c) for c in head + rest])


def build_features(train: DataFrame, test: DataFrame, cut=None,
                   **attach_options) -> tuple[DataFrame, FillStatsModel, OneHotModel]:
    """Both manifests as one model-ready table tagged by ``split``, with the fitted fill
    statistics (training rows only) and the shared one-hot vocabulary (both splits).

    ``cut``, when given, materialises the table after the group fill (for example with a
    checkpoint), so that fitting the statistics, fitting the vocabulary and producing the
    output each read it once instead of recomputing the parsing and group aggregation."""
    both = pre_statistics(union_splits(train, test), [SPLIT, "Group_ID"], **attach_options)
    if cut is not None:
        both = cut(both)
    stats = fill_stats().fit(both.where(col(SPLIT) == "train"))
    derived = derive(stats.transform(both))
    encoder = OneHot(inputCols=ONE_HOT_COLS).fit(derived)
    return feature_order(encoder.transform(derived)), stats, encoder


def split_tables(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training table (with the label) and the test table (without), ``split`` dropped."""
    train = features.where(col(SPLIT) == "train").drop(SPLIT)
    test = features.where(col(SPLIT) == "test").drop(SPLIT, LABEL)
    return train, test
