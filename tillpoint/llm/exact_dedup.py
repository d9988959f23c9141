"""Exact deduplication by sorting documents on their content.

Texts are equal when they agree after lower-casing A-Z.  Sampled splitters
range-partition the rows by content, an external sort puts equal texts next to
each other, and runs of neighbours with the same whole content form a group.

A text that a large share of all rows repeats would fill one range.  Its copies
are therefore split by a hash of their id: each of the ``SPLITS`` parts elects
a row on its own, and the elected rows, at most ``SPLITS`` for each text, are
merged by the SHA-256 digest of the content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.rows import ascii_lower, materialise, pack, unpack

SPLITS = 64
# The splitters reach the driver, so they hold a short prefix of the content
# and a hash that tells contents with the same prefix apart.
PREFIX_CHARS = 48


def _sorted_copies(packed: DataFrame) -> DataFrame:
    """Adds to packed (row, id, content): the digest, the part, the rank within
    the part's copies (largest id first), their largest id and their number."""
    keyed = (packed
             .withColumn("prefix", F.substring("content", 1, PREFIX_CHARS))
             .withColumn("tie", F.xxhash64("content"))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPLITS)).cast("int")))
    ranges = keyed.repartitionByRange("prefix", "tie", "part")
    copies = Window.partitionBy("prefix", "tie", "part", "content")
    newest = copies.orderBy(F.col("id").desc_nulls_last())
    return (ranges
            .select("row", "id", "part", "content",
                    F.row_number().over(newest).alias("rank"),
                    F.max("id").over(copies).alias("top"),
                    F.count(F.lit(1)).over(copies).alias("copies"))
            .withColumn("digest", F.sha2("content", 256))
            .drop("content"))


def duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For every row the group of equal texts that it belongs to.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256 (of the
    normalised text).  The row with the largest id stays; of repeated rows that
    share this id exactly one does.  A null text equals an empty one; null ids
    rank last, and a group without any id keeps one row and has a null keep_id.
    An empty table gives an empty result.
    """
    light = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    packed = light.select(F.struct("id").alias("row"), "id",
                          ascii_lower(F.coalesce("text", F.lit(""))).alias("content"))
    copies = materialise(spark, _sorted_copies(packed).drop("row"), "content-sort")

    parts = Window.partitionBy("digest")
    best_first = parts.orderBy(F.col("top").desc_nulls_last(), "part")
    merged = copies.where("rank = 1").select(
        "digest", "part",
        F.max("top").over(parts).alias("keep_id"),
        F.sum("copies").over(parts).alias("group_size"),
        (F.row_number().over(best_first) == 1).alias("wins"))
    return copies.join(merged, ["digest", "part"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("wins") & (F.col("rank") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The input rows, all columns unchanged, with one row of each equal text.

    The same row stays as in :func:`duplicate_groups`.
    """
    packed = pack(docs, id=docs[id_col],
                  content=ascii_lower(F.coalesce(docs[text_col], F.lit(""))))
    elected = materialise(spark, _sorted_copies(packed).where("rank = 1"), "content-sort")
    best_first = Window.partitionBy("digest").orderBy(F.col("top").desc_nulls_last(), "part")
    beaten = (elected.select("digest", "part", F.row_number().over(best_first).alias("place"))
              .where("place > 1").drop("place"))
    return unpack(elected.join(beaten, ["digest", "part"], "left_anti"))
