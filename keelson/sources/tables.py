"""Fixed manifest schemas and table readers.

Types are never inferred: a schema is applied on read, so a zero-padded id stays text and a
column's type does not change with the data in a file. Floating-point NaN is turned into NULL
at ingest so that every later operator has one missing marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Manifest columns in table order, with their types.
MANIFEST_FIELDS = [
    ("PassengerId", T.StringType()),
    ("HomePlanet", T.StringType()),
    ("CryoSleep", T.BooleanType()),
    ("Cabin", T.StringType()),
    ("Destination", T.StringType()),
    ("Age", T.DoubleType()),
    ("VIP", T.BooleanType()),
    ("RoomService", T.DoubleType()),
    ("FoodCourt", T.DoubleType()),
    ("ShoppingMall", T.DoubleType()),
    ("Spa", T.DoubleType()),
    ("VRDeck", T.DoubleType()),
    ("Name", T.StringType()),
]
LABEL = "Transported"

TEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MANIFEST_FIELDS])
TRAIN_SCHEMA = T.StructType(TEST_SCHEMA.fields + [T.StructField(LABEL, T.BooleanType(), True)])
TEMPLATE_SCHEMA = T.StructType([T.StructField("PassengerId", T.StringType(), True),
                                T.StructField(LABEL, T.BooleanType(), True)])

SCHEMAS = {
    "manifest_train": TRAIN_SCHEMA,
    "manifest_test": TEST_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, in one projection."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; the manifest tables get their fixed schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return nan_to_null(reader.parquet(table_path(tables_dir, name)))


def read_manifests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled and the unlabelled manifest."""
    return read_table(spark, tables_dir, "manifest_train"), read_table(spark, tables_dir, "manifest_test")
