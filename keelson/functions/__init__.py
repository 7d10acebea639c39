"""Column expressions over Spark built-ins."""

from keelson.functions.columns import (bool_to_int, bool_to_text, col, dummy_name, flag, key_prefix,
                                       last_token, parse_number, right_closed_bins, row_total,
                                       split_parts, truncate_to_long, within_tolerance)

__all__ = ["bool_to_int", "bool_to_text", "col", "dummy_name", "flag", "key_prefix", "last_token",
           "parse_number", "right_closed_bins", "row_total", "split_parts", "truncate_to_long",
           "within_tolerance"]
