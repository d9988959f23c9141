"""Live line sources and a preview sink.

The operators take any streaming DataFrame with the feed's columns; these
helpers build one from a newline-delimited socket or from text files
arriving in a folder, stamping each line with its arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket: msg_id, received_at, line.

    A socket carries no message ids, so each line gets a random 64-bit id
    (a hash of a fresh UUID); ids from row positions would repeat across
    micro-batches.  The socket source is not replayable; use a folder or a
    log-based source where restarts must not lose lines."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.xxhash64(F.expr("uuid()")).alias("msg_id"),
                      F.current_timestamp().alias("received_at"), F.col("value").alias("line"))


def folder_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files arriving in ``path``: msg_id, received_at (the
    file's modification time), line.  Each line gets a random 64-bit id
    (a hash of its file path and a fresh UUID); the file source reads each
    file once, so a line is never given two ids."""
    raw = (spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
           .select("value", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_modification_time").alias("received_at")))
    return raw.select(F.xxhash64("_file", F.expr("uuid()")).alias("msg_id"),
                      "received_at", F.col("value").alias("line"))


def preview(stream: DataFrame, rows: int = 10):
    """Print the first ``rows`` rows of every micro-batch to the console."""
    return stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
