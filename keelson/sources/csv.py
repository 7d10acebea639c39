"""Headed CSV in and out.

Reading applies a fixed schema; an empty field is missing, and a field that does not parse as
its column's type becomes NULL rather than failing the job (PERMISSIVE mode). Writing formats
booleans as ``True``/``False``. It refuses a target path that already exists, or replaces it on request;
nothing a caller points at is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.tables import nan_to_null


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headed CSV files with ``schema``; booleans parse case-insensitively. A header that differs from
    the schema is an error. Set ``multi_line`` for text that holds line breaks; each file is then one task.
    """
    # Booleans are read as text and parsed here, so that a malformed boolean nulls only its
    # own field instead of the whole record.
    as_text = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
        for f in schema.fields
    ])
    raw = (spark.read.schema(as_text)
           .option("header", "true")
           .option("mode", "PERMISSIVE")
           .option("multiLine", str(multi_line).lower())
           .option("enforceSchema", "false")
           .option("escape", '"')
           .option("encoding", "UTF-8")
           .option("nullValue", "")
           .option("emptyValue", "")
           .csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            low = F.lower(F.col(f.name))
            cols.append(F.when(low == "true", True).when(low == "false", False)
                        .otherwise(F.lit(None).cast("boolean")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return nan_to_null(raw.select(*cols))


def boolean_text(df: DataFrame) -> DataFrame:
    """Booleans as the text ``True``/``False``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "True").when(~c, "False").otherwise(F.lit(None).cast("string"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _guarded(df: DataFrame) -> DataFrame:
    """``df`` whose text columns fail the job where a value holds a line break."""
    def guard(f):
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            return c
        broken = F.raise_error(F.lit(f"{f.name} holds a line break; write it with multi_line and read it so too")).cast("string")
        return F.when(c.rlike("[\r\n]"), broken).otherwise(c).alias(f.name)

    return df.select(*(guard(f) for f in df.schema.fields))


def write_csv(df: DataFrame, path: str, replace: bool = False, multi_line: bool = False) -> str:
    """Write ``df`` as headed CSV (no index column) to the folder ``path``.

    An existing ``path`` is an error, unless ``replace`` is set: the new files are then written beside it, and
    once they are complete they take its place. A crash leaves either output whole, never a mixture. The earlier
    output is moved aside to ``<path>.replaced-<id>``, not deleted.

    Text with line breaks reads back right only in ``multi_line`` mode, so without it such text is an error.
    """
    target = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}" if replace else path
    text = boolean_text(df)
    ((text if multi_line else _guarded(text)).write.mode("errorifexists")
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(target))
    if replace:
        _swap(df.sparkSession, target, path.rstrip("/"))
    return path


def _swap(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``, and what stands there aside."""
    jvm = spark.sparkContext._jvm
    target, source = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, new))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and not fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-{uuid.uuid4().hex}")):
        raise OSError(f"cannot move {path} aside; the new output is in {new}")
    if not fs.rename(source, target):
        raise OSError(f"cannot move {new} to {path}")
