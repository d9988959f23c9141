"""The pipe-separated item catalog.

A valid line has exactly 29 fields: item_id, title, release_date,
video_release_date, url, then 0/1 flags for genre ids 0..23.  item_id is a
positive decimal integer.  Dates written ``DD-Mon-YYYY`` become DATEs; empty
or other text is NULL.  The latest valid listing of an item wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import field, split_fields

GENRE_FLAGS = 24
CATALOG_FIELDS = 5 + GENRE_FLAGS
DATE_TEXT = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"


def _parse_date(text):
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "dd-MMM-yyyy"))


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines with parsed columns and ``reason`` (NULL when valid)."""
    f = split_fields("line", "|")
    flags = F.slice(F.col("_f"), 6, GENRE_FLAGS)
    flags_ok = F.forall(flags, lambda x: x.isin("0", "1"))
    item_text = field(F.col("_f"), 0)
    item_id = F.when(item_text.rlike(r"^[0-9]+\z"), item_text.try_cast("bigint"))
    ids = F.filter(F.transform(flags, lambda x, i: F.when(x == "1", i)), lambda x: x.isNotNull())
    url = field(F.col("_f"), 4)
    return (lines.withColumn("_f", f)
            .withColumn("item_id", item_id)
            .withColumn("reason",
                        F.when(F.size("_f") != CATALOG_FIELDS, F.lit("wrong_field_count"))
                        .when(F.col("item_id").isNull() | (F.col("item_id") <= 0), F.lit("bad_item_id"))
                        .when(~flags_ok, F.lit("bad_flag")))
            .withColumn("title", field(F.col("_f"), 1))
            .withColumn("release_date", _parse_date(field(F.col("_f"), 2)))
            .withColumn("video_release_date", _parse_date(field(F.col("_f"), 3)))
            .withColumn("url", F.when(url != "", url))
            .withColumn("genre_ids", ids.cast("array<int>"))
            .drop("_f"))


def catalog_quarantine(lines: DataFrame) -> DataFrame:
    return (classify_catalog_lines(lines).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def catalog_items(lines: DataFrame) -> DataFrame:
    """One row per item_id from its valid line with the largest line_no."""
    latest = F.max_by(F.struct("title", "release_date", "video_release_date", "url", "genre_ids"),
                      "line_no")
    return (classify_catalog_lines(lines).where(F.col("reason").isNull())
            .groupBy("item_id").agg(latest.alias("_l"))
            .select("item_id", "_l.title", "_l.release_date", "_l.video_release_date",
                    "_l.url", "_l.genre_ids"))


def genre_names(lookup: DataFrame) -> DataFrame:
    """genre_id and genre_name for the ids that a catalog line can flag.

    At most GENRE_FLAGS rows, however long the lookup, so joins broadcast it."""
    ids = [str(i) for i in range(GENRE_FLAGS)]
    return lookup.where(F.col("key").isin(ids)).select(
        F.col("key").cast("int").alias("genre_id"), F.col("value").alias("genre_name"))


def catalog_genres(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each item's genre ids decoded to names, in id order; ids missing from
    the lookup are skipped."""
    flagged = items.select("item_id", "title", F.explode_outer("genre_ids").alias("genre_id"))
    named = flagged.join(F.broadcast(genre_names(lookup)), "genre_id", "left")
    pair = F.when(F.col("genre_name").isNotNull(), F.struct("genre_id", "genre_name"))
    return (named.groupBy("item_id", "title").agg(F.sort_array(F.collect_list(pair)).alias("_n"))
            .select("item_id", "title", F.col("_n.genre_name").alias("genre_names")))


def genre_item_counts(items: DataFrame, lookup: DataFrame) -> DataFrame:
    counts = (items.select(F.explode("genre_ids").alias("genre_id"))
              .groupBy("genre_id").agg(F.count(F.lit(1)).alias("items")))
    return (counts.join(F.broadcast(genre_names(lookup)), "genre_id", "left")
            .select("genre_id", "genre_name", "items"))


def release_year_counts(items: DataFrame) -> DataFrame:
    return (items.groupBy(F.year("release_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("items")))


def genre_flag_vectors(items: DataFrame) -> DataFrame:
    """item_id and a dense 0/1 vector of its 24 genre flags (for clustering)."""
    from pyspark.ml.functions import array_to_vector

    flags = F.transform(F.sequence(F.lit(0), F.lit(GENRE_FLAGS - 1)),
                        lambda i: F.when(F.array_contains("genre_ids", i), 1.0).otherwise(0.0))
    return items.select("item_id", array_to_vector(flags).alias("features"))


def cluster_genre_mix(clusters: DataFrame, named: DataFrame) -> DataFrame:
    """cluster, items, genre, genre_items, share: genre counts per cluster.
    Items without a genre count under a NULL genre."""
    joined = clusters.join(named, "item_id")
    per_genre = (joined.select("cluster", "item_id", F.explode_outer("genre_names").alias("genre"))
                 .groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("genre_items")))
    totals = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("items"))
    return (per_genre.join(totals, "cluster")
            .withColumn("share", F.col("genre_items") / F.col("items"))
            .select("cluster", "items", "genre", "genre_items", "share"))
