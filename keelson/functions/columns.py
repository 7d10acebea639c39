"""Row-level column expressions.

Every function here returns a ``Column`` (or a list of them) built from Spark's own
expressions, so they compile into whole-stage code and can be mixed into one ``select``.
Column names are parameters; nothing here knows the passenger schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that tolerates dots, spaces and other characters in the name."""
    return F.col(f"`{name}`")


def _c(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def split_parts(c: str | Column, sep: str, count: int) -> list[Column]:
    """The first ``count`` parts of ``c`` split at the literal ``sep``.

    A missing part is NULL (``get`` never raises on a short array), parts are kept exactly as
    written, and extra parts are ignored. A NULL input gives NULL parts.
    """
    parts = F.split(_c(c), re.escape(sep))
    return [F.get(parts, i) for i in range(count)]


def parse_number(c: str | Column) -> Column:
    """Text read as a decimal number; anything else (``x12``, ``12d``, ``NaN``, `` 12``, ``''``) is NULL."""
    decimal = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
    return F.when(_c(c).rlike(decimal), _c(c).try_cast("double"))


def key_prefix(c: str | Column, sep: str = "_") -> Column:
    """The text before the first ``sep``; the whole string when there is none."""
    return F.substring_index(_c(c), sep, 1)


def last_token(c: str | Column, sep: str = "/", default: str = "Unknown") -> Column:
    """The text after the last ``sep`` (the whole string when there is none), or ``default``
    when the input is NULL."""
    return F.coalesce(F.substring_index(_c(c), sep, -1), F.lit(default))


def row_total(cols: Sequence[str | Column]) -> Column:
    """Sum across columns with NULL counted as 0; all NULL gives 0."""
    total = None
    for c in cols:
        term = F.coalesce(_c(c), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def flag(predicate: Column) -> Column:
    """A predicate that is false, never NULL, when its inputs are missing."""
    return F.coalesce(predicate, F.lit(False))


def right_closed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` with right-closed intervals ``(edges[i], edges[i+1]]``, the lowest edge
    included in the first; values outside ``[edges[0], edges[-1]]`` and NULL get NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per interval")
    x = _c(c)
    expr = F.when((x >= edges[0]) & (x <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((x > lo) & (x <= hi), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def bool_to_int(c: str | Column) -> Column:
    """True/false as 1/0; NULL stays NULL."""
    return _c(c).cast("int")


def bool_to_text(c: str | Column) -> Column:
    """True/false as the text ``True``/``False``; NULL stays NULL."""
    x = _c(c)
    return F.when(x, F.lit("True")).when(~x, F.lit("False")).otherwise(F.lit(None).cast("string"))


def truncate_to_long(c: str | Column) -> Column:
    """A number truncated toward zero as a 64-bit integer."""
    return F.when(_c(c).isNull(), F.lit(None).cast("long")).otherwise(_c(c).cast("long"))


def within_tolerance(expected: str | Column, actual: str | Column,
                     rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """``|expected - actual| <= atol + rtol * |actual|``; two NULLs agree, one NULL does not."""
    e, a = _c(expected), _c(actual)
    close = F.abs(e - a) <= F.lit(atol) + F.lit(rtol) * F.abs(a)
    return F.when(e.isNull() & a.isNull(), True).when(e.isNull() | a.isNull(), False).otherwise(close)


def dummy_name(prefix: str, level: str) -> str:
    """Name of a 0/1 column: ``prefix_level`` with each character of the level other than an
    ASCII letter or digit replaced by ``_``."""
    return f"{prefix}_{re.sub(r'[^A-Za-z0-9]', '_', level)}"
