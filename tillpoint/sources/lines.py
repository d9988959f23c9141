"""Text files as line tables, and delimited lines split against a schema.

``read_lines`` keeps an explicit file-order position so "first line",
"first n lines" and "later line wins" do not depend on partitioning: the
position is (file path, block start, row id within the scan), which orders
lines as they appear in each file.  ``split_columns`` applies a caller's
schema to delimited lines with a chosen error policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillpoint.functions.text import DECIMAL_LITERAL, INTEGER_LITERAL, field, split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (blank lines kept): ``value`` and a sortable ``pos``."""
    return (spark.read.text(path)
            .select("value", F.struct(F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_block_start").alias("block"),
                                      F.monotonically_increasing_id().alias("row")).alias("pos")))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and its whole text ``raw``."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("raw")))


def _cast_field(text, data_type: str):
    if data_type in ("string",):
        return text
    if data_type in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(data_type))
    if data_type in ("double", "float"):
        return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast(data_type))
    return text.try_cast(data_type)


def split_columns(lines: DataFrame, sep: str, schema: StructType, line_col: str = "value",
                  on_error: str = "fail", keep=()) -> DataFrame:
    """Split ``line_col`` at every ``sep`` (no quoting) and type the first
    len(schema) fields.  Extra fields are ignored.  A line with too few
    fields or a field that does not read as its type is malformed:
    ``on_error='fail'`` raises when the result is computed, ``'drop'`` leaves
    it out, ``'keep'`` returns it with a ``reason``."""
    parts = split_fields(line_col, sep)
    cols, checks = [], []
    for i, f in enumerate(schema.fields):
        text = field(F.col("_f"), i)
        value = _cast_field(text, f.dataType.simpleString())
        cols.append(value.alias(f.name))
        checks.append(text.isNull() | value.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    reason = (F.when(F.size("_f") < len(schema.fields), F.lit("too_few_fields"))
              .when(~ok, F.lit("bad_value")))
    out = lines.withColumn("_f", parts).select(*keep, *cols, reason.alias("reason"))
    if on_error == "keep":
        return out
    if on_error == "drop":
        return out.where(F.col("reason").isNull()).drop("reason")
    if on_error == "fail":
        checked = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("reason"))))
        return out.where(checked).drop("reason")
    raise ValueError(f"unknown on_error policy: {on_error}")
