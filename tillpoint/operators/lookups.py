"""The genre lookup file: previews, id/name pairs and the id -> name lookup.

Lines are ``name|id``.  An exactly empty line is skipped; any other line
needs at least two fields when split at every '|' (a white-space-only line
has one field and is malformed, like a name without an id).  Fields keep
their exact text, so a trailing space or CR is part of the key or value.
A later line for the same id overrides an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import field, split_fields


def first_line(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    return lines.orderBy(order_col).limit(1).select("line")


def take_lines(lines: DataFrame, n: int = 5, order_col: str = "line_no") -> DataFrame:
    return lines.orderBy(order_col).limit(n).select(order_col, "line")


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields("line", "|"))


def lookup_pairs(lines: DataFrame) -> DataFrame:
    """(line_no, key = field 2, value = field 1) for every well-formed line."""
    return (_split(lines)
            .where((F.col("line") != "") & (F.size("_f") >= 2))
            .select("line_no", field(F.col("_f"), 1).alias("key"),
                    field(F.col("_f"), 0).alias("value")))


def malformed_lookup_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines without an id, with the reason."""
    return (_split(lines)
            .where((F.col("line") != "") & (F.size("_f") < 2))
            .select("line_no", "line", F.lit("missing_id").alias("reason")))


def build_lookup(pairs: DataFrame) -> DataFrame:
    """One row per key with the value from its latest line."""
    return pairs.groupBy("key").agg(F.max_by("value", "line_no").alias("value"))


def lookup_map(lookup: DataFrame) -> DataFrame:
    """The lookup as a one-row ``MAP<STRING,STRING>`` column ``lookup``."""
    return lookup.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("lookup"))
