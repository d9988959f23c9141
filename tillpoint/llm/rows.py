"""Helpers to carry a caller's rows through an operator whatever columns they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import scratch_path

ROW = "row"
BATCH_ROWS, MAX_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
# Words are runs of characters other than space and the five ASCII control spaces.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """One struct column holding each input row, beside the named new columns.

    Whatever the input's columns are called, they cannot clash with the new ones.
    """
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(ROW),
                       *[expr.alias(name) for name, expr in columns.items()])


def unpack(packed: DataFrame, *added: str) -> DataFrame:
    """The packed rows as columns again, followed by the added columns.

    An input column with the name of an added one gives way to it.
    """
    taken = {name.lower() for name in added}
    kept = [c for c in packed.schema[ROW].dataType.names if c.lower() not in taken]
    return packed.select(*[F.col(f"{ROW}.`{c}`").alias(c) for c in kept], *added)


def materialise(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    The written table outlives lost executors and is computed only once,
    however many later steps read it.
    """
    path = scratch_path(spark, name)
    before = spark.conf.get(BATCH_ROWS)
    # Texts are long: Python workers get fewer rows at once than Spark's default.
    spark.conf.set(BATCH_ROWS, str(MAX_BATCH_ROWS))
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(frame.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; null and white space have none."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), WORD_PATTERN)) - 1).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    On pure ASCII text the built-in ``lower`` does exactly that and is faster.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, lower)))
