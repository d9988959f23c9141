"""Table readers.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase lines with their arrival metadata:
    msg_id, received_at, sender, sent_at, line."""
    return read_table(spark, data_dir, "purchase_feed")


def point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labeled-point lines: msg_id, received_at, line."""
    return read_table(spark, data_dir, "point_feed")


def genre_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre lookup file, one row per line: line_no, line."""
    return read_table(spark, data_dir, "genre_lines")


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item catalog file, one row per line: line_no, line."""
    return read_table(spark, data_dir, "catalog_lines")


def page_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless page training TSV, one row per line: line_no, line."""
    return read_table(spark, data_dir, "page_train_lines")


def newsgroup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newsgroup corpus, one row per file: path, raw."""
    return read_table(spark, data_dir, "newsgroup_posts")
