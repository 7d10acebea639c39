"""Raw records in and out: validity rules, drift between manifests, and CSV output that is replaced."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keelson.plans import intake
from keelson.sources.csv import read_csv, write_csv
from keelson.sources.tables import TEST_SCHEMA, TRAIN_SCHEMA

SOUND = ("1_01", "Earth", False, "B/0/P", None, 0.0, None, 0.0, None, 5.0, 0.0, 0.0, "Made Up")


def changed(**values):
    return tuple(values.get(f.name, v) for f, v in zip(TEST_SCHEMA.fields, SOUND))


def test_each_rule_sets_its_record_aside(spark):
    # Made-up records, each breaking the rules it is listed with.
    cases = {"1_01": ("", {}), "x1_01": ("group", {}), "_01": ("group", {}), "2_01": ("cabin", {"Cabin": "B/x/P"}), "3_01": ("cabin", {"Cabin": "B/-1/P"}),
             "4_01": ("cabin", {"Cabin": "/1/P"}), "5_01": ("cabin", {"Cabin": "B/1"}), "6_01": ("age", {"Age": -1.0}), "7_01": ("age", {"Age": 120.5}),
             "8_01": ("amount", {"Spa": -2.0}), "9_01": ("cryosleep", {"CryoSleep": True}), "10_01": ("amount,cryosleep", {"CryoSleep": True, "Spa": -2.0}),
             "11_01": ("", {"Cabin": None, "Age": None, "Spa": None, "ShoppingMall": None, "CryoSleep": True}), "a_1": ("group,cabin,age", {"Cabin": "", "Age": 999.0})}
    rows = [changed(PassengerId=k, **v) for k, (_, v) in cases.items()]
    out = tempfile.mkdtemp(prefix="keelson-intake-")
    got = intake.quarantine(spark.createDataFrame([(*r, True) for r in rows + rows[:3]], TRAIN_SCHEMA), spark.createDataFrame(rows[:2], TEST_SCHEMA), out)
    train = {r.PassengerId: (r.reasons, r.accepted) for r in got.where("split = 'train'").collect()}
    assert train == {k: (reasons, reasons == "") for k, (reasons, _) in cases.items()} and got.count() == len(cases) + 2
    accepted, rejected = spark.read.parquet(f"{out}/accepted"), spark.read.parquet(f"{out}/rejected")
    assert accepted.count() + rejected.count() == got.count() and accepted.join(rejected, ["split", "PassengerId"]).count() == 0
    assert set(TRAIN_SCHEMA.names) < set(rejected.columns) and "reasons" in rejected.columns


def test_replacing_keeps_the_earlier_output_aside(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keelson-csv-"), "out")
    first, second = (spark.range(n).select(F.col("id").cast("string").alias("id")) for n in (3, 5))
    write_csv(first, path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_csv(second, path)
    write_csv(second, path, replace=True)
    assert read_csv(spark, path, second.schema).count() == 5
    aside = [d for d in os.listdir(os.path.dirname(path)) if d.startswith("out.")]
    assert len(aside) == 1 and read_csv(spark, f"{os.path.dirname(path)}/{aside[0]}", first.schema).count() == 3


def test_line_breaks_survive_or_raise(spark):
    df = spark.createDataFrame([("a\nb",), ("c\r\n\"d\"",), ("e",)], "t string")
    folder = tempfile.mkdtemp(prefix="keelson-csv-")
    with pytest.raises(Exception, match="line break"):
        write_csv(df, f"{folder}/plain")
    write_csv(df, f"{folder}/whole", multi_line=True)
    assert sorted(read_csv(spark, f"{folder}/whole", df.schema, multi_line=True).collect()) == sorted(df.collect())
