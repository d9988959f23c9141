"""Streaming jobs run over a captured feed table.

The window jobs read the table as a live source, in any order of its files
(``tillpoint.plans.live``).  Each other job stages the table as a file stream in arrival order (micro-batches of at
most ``ROWS_PER_BATCH`` rows, at least two, in files of ``ROWS_PER_FILE``), runs the streaming query until
every staged file is processed, flushes the window still held at the end of
input, and returns the results read back from the job's output folder.
Jobs that must resume after a stop (the ``*_restart`` jobs, the ingests and
the user-state jobs) stage the rows up to the window after the one
holding the median arrival, run (committing the median's window), stage the
rest and run again on the same checkpoint and stored state.

Folders are new per run, under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timing import window_start
from tillpoint.plans.live import feed_source, live_windows
from tillpoint.session import scratch_path
from tillpoint.sources.replay import replay_stream, stage_replay
from tillpoint.sources.tables import point_feed, purchase_feed
from tillpoint.streaming import arrivals
from tillpoint.streaming import purchase_jobs as pj
from tillpoint.streaming import regression_jobs as rj
from tillpoint.streaming.batches import BatchStore, path_exists, run_available


ROWS_PER_BATCH = 2_000_000
# A file is read by one task.
ROWS_PER_FILE = 100_000


class FeedRun:
    """Folders of one streaming run: staged source, checkpoint and outputs."""

    def __init__(self, spark: SparkSession, feed: DataFrame, name: str,
                 rows_per_batch: int | None = None, out_dir: str | None = None):
        self.spark = spark
        self.feed = feed
        root = scratch_path(spark, name)
        self.source = f"{root}/source"
        self.checkpoint = f"{root}/checkpoint"
        self.store = BatchStore(out_dir or f"{root}/out")
        self.rows_per_batch = rows_per_batch or ROWS_PER_BATCH

    def _batches(self, rows: DataFrame) -> tuple[int, int]:
        """The number of micro-batches for ``rows`` and of files in each."""
        n = rows.count()
        batches = max(2, -(-n // self.rows_per_batch))
        return batches, max(1, -(-n // (batches * ROWS_PER_FILE)))

    def restart_cut(self, rows_of_interest: DataFrame):
        """The start of the first window after the one holding the median
        ``received_at`` of ``rows_of_interest`` (None if there is none)."""
        median = rows_of_interest.agg(
            F.percentile_approx(F.unix_micros("received_at"), 0.5, 100000)).first()[0]
        if median is None:
            return None
        median_window = (median - median % 10_000_000) // 1_000_000
        later = (self.feed.select(window_start("received_at").alias("w"))
                 .where(F.col("w") > F.timestamp_seconds(F.lit(median_window))))
        return later.agg(F.min("w")).first()[0]

    def run(self, build, rows: DataFrame | None = None):
        """Stage ``rows`` (default the whole feed), then run ``build(stream)``
        -> (writer, sink) over every file available."""
        rows = self.feed if rows is None else rows
        batches, files = self._batches(rows)
        stage_replay(rows, self.source, batches * files)
        writer, sink = build(replay_stream(self.spark, self.source, self.feed.schema, files))
        run_available(writer, self.checkpoint)
        return sink

    def run_in_two(self, build, rows_of_interest: DataFrame | None = None, between=None):
        """Run until the median's window is committed, stop (calling
        ``between`` if given), stage the rest and resume on the same
        checkpoint."""
        cut = self.restart_cut(self.feed if rows_of_interest is None else rows_of_interest)
        if cut is None:
            return self.run(build)
        upto = window_start("received_at") <= F.lit(cut)
        self.run(build, self.feed.where(upto))
        if between is not None:
            between()
        return self.run(build, self.feed.where(~upto))

    def output(self, name: str, default_schema: str | None = None) -> DataFrame:
        return self.store.read_all(self.spark, name, default_schema).drop("batch_id")


def _windowed(spark, data_dir, name, handler):
    """Run a window job over the replayed feed."""
    run = FeedRun(spark, purchase_feed(spark, data_dir), name)

    def build(stream):
        return pj.windowed_query(stream, run.store, handler)

    sink = run.run(build)
    sink.flush(spark)
    return run


def _window_output(spark, data_dir, output: str):
    return live_windows(spark, feed_source(data_dir), scratch_path(spark, f"window-{output}"), output)


def purchase_stream_batch_report(spark, data_dir):
    """Per 10-second window: purchases, unique users, revenue and top product, from the stream."""
    return _window_output(spark, data_dir, "report")


def purchase_stream_batch_ranking(spark, data_dir):
    """Per 10-second window: every product numbered by purchases, from the stream."""
    return _window_output(spark, data_dir, "ranking")


def purchase_stream_batch_head(spark, data_dir):
    """Per 10-second window: the ten purchases with the smallest message ids, from the stream."""
    return _window_output(spark, data_dir, "head")


def stream_batch_top_product(spark, data_dir):
    """Per 10-second window: the most purchased product and its count, from the stream."""
    return _window_output(spark, data_dir, "top_product")


def _user_state_run(spark, data_dir, name: str, restart: bool = True) -> FeedRun:
    """Stage 1 (window contributions) and stage 2 (running totals), with
    stage 2 run after each part of stage 1 so both resume from checkpoints."""
    from tillpoint.streaming import user_state as us

    run = FeedRun(spark, purchase_feed(spark, data_dir), name)
    totals = BatchStore(f"{run.store.root}-totals")

    def build(stream):
        return pj.windowed_query(stream, run.store, us.contributions_handler)

    def stage_two():
        if run.store.latest_id(spark, us.CONTRIBUTIONS) is not None:
            run_available(us.running_totals_query(spark, run.store, totals), f"{run.checkpoint}-totals")

    sink = run.run_in_two(build, between=stage_two) if restart else run.run(build)
    sink.flush(spark)
    stage_two()
    run.store = totals
    return run


def purchase_stream_user_updates(spark, data_dir):
    """Per window, the running totals of each user who bought in it, kept
    between micro-batches (stopped at the median window and resumed)."""
    from tillpoint.streaming import user_state as us

    return _user_state_run(spark, data_dir, "user-updates").output("updates", us.UPDATES_OUT)


def purchase_stream_user_history(spark, data_dir):
    """After each window, every user seen so far with totals to that window, from the stream."""
    run = _windowed(spark, data_dir, "user-history", pj.user_state_handler(("updates", "windows")))
    return pj.user_history(spark, run.store)


def purchase_stream_cumulative_users(spark, data_dir):
    """Per window with purchases: first-time users and distinct users so far,
    with the seen users kept between micro-batches."""
    from tillpoint.streaming import user_state as us

    return _user_state_run(spark, data_dir, "cumulative-users").output("cumulative", us.CUMULATIVE_OUT)


def approx_unique_users_per_hour(spark, data_dir):
    """Per arrival hour: exact purchases and a HyperLogLog estimate of users,
    from a streaming aggregation whose sketches live in the state store."""
    run = _stored_run(spark, data_dir, "hourly-users", pj.hourly_users_query)
    return pj.latest_per_key(run.store, spark, "hourly_users", "hour_start")


def _stored_run(spark, data_dir, name: str, query, restart: bool = False) -> FeedRun:
    """Store each message of the feed once, then run ``query`` over the stored
    purchases; with ``restart`` both stop at the median window and resume."""
    run = FeedRun(spark, purchase_feed(spark, data_dir), name)

    def store(stream):
        return arrivals.arrivals_query(stream, run.store), None

    def count():
        if path_exists(spark, run.store.path("messages")):
            run_available(query(pj.stored_purchases(spark, run.store), run.store), f"{run.checkpoint}-{name}")

    if restart:
        run.run_in_two(store, between=count)
    else:
        run.run(store)
    count()
    return run


def _user_totals(spark, data_dir, restart: bool):
    run = _stored_run(spark, data_dir, "user-totals", pj.user_totals_query, restart)
    return pj.latest_totals(run.store, spark)


def purchase_stream_user_totals(spark, data_dir):
    """Final purchases and revenue per user from a state-store streaming aggregation."""
    return _user_totals(spark, data_dir, restart=False)


def purchase_stream_user_totals_restart(spark, data_dir):
    """The same totals with the stream stopped at the median window and resumed."""
    return _user_totals(spark, data_dir, restart=True)


def _online(spark, data_dir, name, restart=False, model_dir: str | None = None) -> FeedRun:
    run = FeedRun(spark, point_feed(spark, data_dir), name, out_dir=model_dir)

    def build(stream):
        return rj.online_training_query(stream, run.store)

    if restart:
        from tillpoint.operators.regression import points

        sink = run.run_in_two(build, points(run.feed))
    else:
        sink = run.run(build)
    sink.flush(spark)
    return run


def _final_weights(run: FeedRun) -> DataFrame:
    spark = run.spark
    model = run.store.read_version(spark, "model")
    zeros = spark.range(100).select(F.col("id").cast("int").alias("pos"))
    if model is None:
        return zeros.withColumn("weight", F.lit(0.0))
    exploded = model.select(F.posexplode("weights").alias("pos", "weight"))
    return (zeros.join(exploded, "pos", "left")
            .select("pos", F.coalesce("weight", F.lit(0.0)).alias("weight")))


def online_regression_stream_weights(spark, data_dir, model_dir: str | None = None):
    """Per-window weights from the streaming trainer."""
    return (_online(spark, data_dir, "online-weights", model_dir=model_dir).output("window_weights")
            .select("window_start", F.posexplode("w_after").alias("pos", "weight"))
            .withColumn("pos", F.col("pos").cast("int")))


def online_regression_stream_predictions(spark, data_dir, model_dir: str | None = None):
    """Each point scored with the weights from before its window's step, by the streaming trainer."""
    return (_online(spark, data_dir, "online-predictions", model_dir=model_dir).output("predictions")
            .select("msg_id", "window_start", "label", "prediction"))


def online_regression_restart(spark, data_dir, model_dir: str | None = None):
    """Final weights of online training stopped at the median window and resumed from stored state."""
    return _final_weights(_online(spark, data_dir, "online-restart", restart=True, model_dir=model_dir))


def point_feed_stream_batch_sizes(spark, data_dir):
    """Valid and malformed points per 10-second window, counted by the streaming job."""
    run = FeedRun(spark, point_feed(spark, data_dir), "point-batch-sizes")
    sink = run.run(lambda stream: rj.batch_sizes_query(stream, run.store))
    sink.flush(spark)
    return run.output("batch_sizes")


def event_time_daily_stream(spark, data_dir, allowed_lateness_seconds: int = 3600):
    """The sender-clock daily report computed by the streaming job."""
    from tillpoint.streaming import event_time as et

    run = FeedRun(spark, purchase_feed(spark, data_dir), "event-time-daily")
    for rows in (run.feed, et.closing_message(run.feed, 1), et.closing_message(run.feed, 2)):
        run.run(lambda stream: (arrivals.arrivals_query(stream, run.store), None), rows)
        if not path_exists(spark, run.store.path("messages")):
            break
        run_available(et.on_time_query(spark, run.store, allowed_lateness_seconds), f"{run.checkpoint}-on-time")
    else:
        run_available(et.late_query(spark, run.store, allowed_lateness_seconds), f"{run.checkpoint}-late")
    return et.daily_report(run.store, spark)


def _purchase_ingest_run(spark, data_dir) -> FeedRun:
    run = FeedRun(spark, purchase_feed(spark, data_dir), "purchase-ingest")
    run.run_in_two(lambda stream: (arrivals.arrivals_query(stream, run.store), None))
    return run


def purchase_feed_stream_ingest(spark, data_dir):
    """Typed purchases written by the streaming ingest (stopped at the median
    window and resumed from its checkpoint)."""
    return arrivals.stored_purchases(spark, _purchase_ingest_run(spark, data_dir).store)


def purchase_feed_stream_quarantine(spark, data_dir):
    """Malformed purchase messages written by the streaming ingest."""
    return _purchase_ingest_run(spark, data_dir).output("quarantine")


def point_feed_stream_ingest(spark, data_dir):
    """Typed points written by the streaming ingest."""
    run = FeedRun(spark, point_feed(spark, data_dir), "point-ingest")
    sink = run.run(lambda stream: rj.ingest_query(stream, run.store))
    sink.flush(spark)
    return run.output("points")
