"""Sorting raw manifest records before any feature is built: sound ones go on, the others are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import col, flag, key_prefix
from keelson.operators.checks import broken_rules
from keelson.plans import recipe
from keelson.plans.features import materialize
from keelson.plans.recipe import AMOUNTS, KEY, SPLIT
from keelson.session import fresh_dir
from keelson.sources.tables import read_manifests


def record_rules() -> dict[str, Column]:
    """What makes a raw record unsound, by reason. Missing values break no rule."""
    deck, number, side = recipe.cabin_fields()
    return {
        "group": ~key_prefix(KEY).rlike(r"\A[0-9]+\z"),
        "cabin": col("Cabin").isNotNull() & ((F.coalesce(deck, F.lit("")) == "") | (F.coalesce(side, F.lit("")) == "")
                                             | flag(number < 0) | number.isNull()),
        "age": ~col("Age").between(0, 120),
        "amount": F.exists(F.array(*(col(a) for a in AMOUNTS)), lambda a: a < 0),
        "cryosleep": recipe.asleep() & F.exists(F.array(*(col(a) for a in AMOUNTS)), lambda a: a != 0),
    }


def quarantine(train: DataFrame, test: DataFrame, out_dir: str) -> DataFrame:
    """Write one record per passenger of both manifests to ``accepted`` or, with its reasons, to ``rejected``
    under ``out_dir``, and return ``(split, PassengerId, accepted, reasons)``. Resent copies are dropped."""
    records = materialize(recipe.union_splits(train, test).dropDuplicates([SPLIT, KEY]).withColumn("reasons", broken_rules(record_rules())))
    records.where("reasons = ''").drop("reasons").write.parquet(f"{out_dir}/accepted")
    records.where("reasons != ''").write.parquet(f"{out_dir}/rejected")
    return records.select(SPLIT, KEY, (F.col("reasons") == "").alias("accepted"), "reasons")


def quarantine_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passenger of both manifests, accepted or set aside with the rules that the raw record breaks."""
    return quarantine(*read_manifests(spark, tables_dir), fresh_dir(spark, "intake"))
