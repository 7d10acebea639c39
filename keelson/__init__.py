"""keelson: PySpark operators and pipelines that take a raw passenger table to a
validated, scored binary classifier.

Subpackages:

* ``sources``   -- fixed-schema readers and writers (Parquet, CSV).
* ``functions`` -- column expressions: composite-field parsing, totals, flags, bins, casts.
* ``operators`` -- DataFrame operators: imputation, encoding, profiling, relational helpers,
  splits and folds, metrics, data-quality checks and model estimators.
* ``plans``     -- the passenger recipes built from the operators, one function per job.
* ``streaming`` -- Structured Streaming jobs over arriving manifest files.
"""

__version__ = "0.1.0"
