"""Passenger jobs built from the operators; each takes ``(spark, tables_dir)``."""
