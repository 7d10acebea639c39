"""Structured Streaming jobs over arriving manifest files."""

from keelson.streaming.jobs import (counts_to_rows, null_counts, read_arriving, read_null_profile,
                                    start_null_profile, start_scoring)

__all__ = ["counts_to_rows", "null_counts", "read_arriving", "read_null_profile", "start_null_profile",
           "start_scoring"]
