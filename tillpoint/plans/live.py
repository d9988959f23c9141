"""Purchase and training jobs on a folder that keeps receiving feed files.

Each call processes the Parquet files that arrived in ``source_dir`` since the
last one and returns the results so far.  Checkpoint, state and results stay in
``work_dir``, so a job that stopped goes on in a new process, files are counted
once, and so are messages, even if a copy comes in a later file.

Purchases may come in any order: a late one corrects the results that it
belongs to.  The online model cannot go back, so it holds back the newest
arrival window until later rows show that it is complete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillpoint.sources.tables import table_path
from tillpoint.session import scratch_path
from tillpoint.streaming import arrivals, purchase_jobs, regression_jobs
from tillpoint.streaming.batches import BatchStore, path_exists, run_available

PURCHASE_FEED = "msg_id bigint, received_at timestamp, sender string, sent_at timestamp, line string"
POINT_FEED = "msg_id bigint, received_at timestamp, line string"


def store_purchases(spark: SparkSession, source_dir: str, work_dir: str, correct=None,
                    files_per_batch: int = 1000) -> BatchStore:
    """Store the new messages of a folder, and let ``correct(new, every, batch_id)``
    write the results that they change."""
    store = BatchStore(f"{work_dir}/results")
    stream = (spark.readStream.schema(PURCHASE_FEED).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    run_available(arrivals.arrivals_query(stream, store, correct and correct(store)),
                  f"{work_dir}/checkpoint")
    return store


def live_windows(spark: SparkSession, source_dir: str, work_dir: str, output: str) -> DataFrame:
    """One of ``arrivals.WINDOW_OUTPUTS`` for each window."""
    store = store_purchases(spark, source_dir, work_dir, partial(arrivals.correct_windows, output=output))
    return arrivals.newest_windows(spark, store, output)


def live_window_report(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Purchases, unique users, revenue and top product of each window."""
    return live_windows(spark, source_dir, work_dir, "report")


def live_purchase_report(spark: SparkSession, source_dir: str, work_dir: str,
                         files_per_batch: int = 1000) -> DataFrame:
    """The purchase report after each window: purchases, unique users, revenue and
    most purchased product of the window and all before it.  Malformed lines are
    in ``results/quarantine`` of the work folder."""
    store = store_purchases(spark, source_dir, work_dir, arrivals.correct_running_report, files_per_batch)
    return arrivals.newest_windows(spark, store, "running_report")


def feed_source(data_dir: str) -> str:
    """The purchase feed table as a live source: a pattern, since a file stream takes
    a table that is one file only by a pattern."""
    return table_path(data_dir, "purchase_feed").removesuffix("t") + "[t]"


def purchase_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase report after each window, from the feed table as a live source."""
    return live_purchase_report(spark, feed_source(data_dir), scratch_path(spark, "live-report"))


def live_user_totals(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Purchases and revenue of each user so far."""
    store = store_purchases(spark, source_dir, work_dir)
    if not path_exists(spark, store.path("messages")):
        return spark.createDataFrame([], "user_id string, num_purchases bigint, revenue decimal(28,2)")
    totals = purchase_jobs.user_totals_query(purchase_jobs.stored_purchases(spark, store), store)
    run_available(totals, f"{work_dir}/totals-checkpoint")
    return purchase_jobs.latest_totals(store, spark)


def live_model_weights(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """The online model's weights before and after each complete window."""
    store = BatchStore(f"{work_dir}/results")
    stream = spark.readStream.schema(POINT_FEED).parquet(source_dir)
    writer, _ = regression_jobs.online_training_query(stream, store)
    run_available(writer, f"{work_dir}/checkpoint")
    return store.read_all(spark, "window_weights").drop("batch_id")
