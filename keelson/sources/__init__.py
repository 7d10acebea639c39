"""Readers and writers with fixed schemas."""

from keelson.sources.csv import read_csv, write_csv
from keelson.sources.tables import (LABEL, MANIFEST_FIELDS, SCHEMAS, TEMPLATE_SCHEMA, TEST_SCHEMA,
                                    TRAIN_SCHEMA, nan_to_null, read_manifests, read_table, table_path)

__all__ = ["LABEL", "MANIFEST_FIELDS", "SCHEMAS", "TEMPLATE_SCHEMA", "TEST_SCHEMA", "TRAIN_SCHEMA",
           "nan_to_null", "read_csv", "read_manifests", "read_table", "table_path", "write_csv"]
