"""Messages of a live feed, each kept once, and reports that late ones correct.

Copies of a message carry the same arrival time, so a new message can only
repeat one that is stored for its own arrival day.  ``Arrivals`` looks for copies
there and nowhere else, whatever time has passed, and adds the new messages in
a partition for each arrival day and micro-batch.  A retried micro-batch finds
the messages from before it and rewrites its own partitions.

Reports are written in update mode: a micro-batch writes new rows for the
windows that its messages change, and the newest row of a window is the one
that counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.functions.timing import utc_date, window_start
from tillpoint.operators import windows as win
from tillpoint.operators.purchases import parse_purchase_lines
from tillpoint.streaming.batches import BatchStore, path_exists

MESSAGES = ("msg_id bigint, received_at timestamp, sender string, sent_at timestamp, line string, "
            "user_id string, product string, price decimal(18,2), reason string, "
            "window_start timestamp, arrival_day date, batch_id bigint")
DAY_SUMS = "user_id string, product string, n bigint, revenue decimal(28,2), arrival_day date"
REPORT = ("window_start timestamp, num_purchases bigint, unique_users bigint, "
          "total_revenue decimal(28,2), top_product string, top_product_purchases bigint")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace(rows: DataFrame, path: str, *parts: str) -> None:
    """Write rows in place of the partitions that they belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


class Arrivals:
    """The parsed messages of a purchase feed, valid or not, each once."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.path, MESSAGES)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the messages of a micro-batch that are new, and return them."""
        spark = batch.sparkSession
        rows = (parse_purchase_lines(batch.dropDuplicates(["msg_id", "line", "sender"]))
                .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
                .withColumn("window_start", window_start("received_at", win.WINDOW_SECONDS))
                .withColumn("arrival_day", utc_date("received_at")))
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if first is not None:
            known = self.read(spark).where(
                (F.col("batch_id") < batch_id) & F.col("received_at").between(F.lit(first), F.lit(last))
                & F.col("arrival_day").between(utc_date(F.lit(first)), utc_date(F.lit(last))))
            new = rows.join(known.select("msg_id"), "msg_id", "left_anti")
            _replace(new.withColumn("batch_id", F.lit(batch_id)), self.path, "arrival_day", "batch_id")
        return self.read(spark).where(F.col("batch_id") == batch_id)


Correct = Callable[[DataFrame, DataFrame, int], None]


def stored_purchases(spark: SparkSession, store: BatchStore) -> DataFrame:
    """The stored purchases as a table, in the columns of the ingest."""
    return (Arrivals(store.path("messages")).read(spark).where(F.col("reason").isNull())
            .select("msg_id", "received_at", "sender", "sent_at", "user_id", "product", "price"))


def arrivals_query(stream: DataFrame, store: BatchStore, correct: Correct | None = None):
    """Writer that stores new messages and the quarantine, and then hands the new
    messages, all messages so far and the batch id to ``correct``."""
    arrivals = Arrivals(store.path("messages"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = arrivals.add(batch, batch_id)
            store.write(new.where(F.col("reason").isNotNull())
                        .select("msg_id", "received_at", "sender", "line", "reason"), "quarantine", batch_id)
            if correct is not None:
                every = arrivals.read(batch.sparkSession).where(F.col("batch_id") <= batch_id)
                correct(new, every, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(handle)


WINDOW_OUTPUTS = {
    "report": win.window_report,
    "ranking": lambda rows: win.window_ranking(win.valid(rows)),
    "top_product": lambda rows: win.window_top_product(win.valid(rows)),
    "head": lambda rows: win.window_head(win.valid(rows)),
}


def correct_windows(store: BatchStore, output: str) -> Correct:
    """Writes an output of every window that has new messages, over all of its messages."""
    def correct(new: DataFrame, every: DataFrame, batch_id: int) -> None:
        changed = new.select("arrival_day", "window_start").distinct()
        rows = every.join(changed, ["arrival_day", "window_start"], "left_semi")
        store.write(WINDOW_OUTPUTS[output](rows), output, batch_id)
    return correct


def newest_windows(spark: SparkSession, store: BatchStore, output: str) -> DataFrame:
    """The rows of each window that were written last."""
    last = F.max("batch_id").over(Window.partitionBy("window_start")).alias("last")
    return (store.read_all(spark, output).select("*", last).where("batch_id = last")
            .drop("batch_id", "last"))


def correct_running_report(store: BatchStore) -> Correct:
    """Writes the running report from the first window with new purchases on.

    Only messages from that window's day on are read again; of each earlier day
    the sums by user and by product are kept.
    """
    sums = store.path("day_sums")

    def correct(new: DataFrame, every: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        first, days = win.valid(new).agg(F.min("window_start"), F.collect_set("arrival_day")).first()
        if first is None:
            store.write(spark.createDataFrame([], REPORT), "running_report", batch_id)
            return
        since = F.lit(min(days))
        bought = win.valid(every).where(F.col("arrival_day") >= since)
        earlier = _read(spark, sums, DAY_SUMS).where(F.col("arrival_day") < since)
        report = win.running_report(bought, earlier)
        store.write(report.where(F.col("window_start") >= F.lit(first)), "running_report", batch_id)
        by_key = (bought.where(F.col("arrival_day").isin(days))
                  .groupingSets([["arrival_day", "user_id"], ["arrival_day", "product"]],
                                "arrival_day", "user_id", "product")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("price").cast(win.MONEY).alias("revenue")))
        _replace(by_key, sums, "arrival_day")
    return correct
