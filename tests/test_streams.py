"""Streaming jobs: the streamed results equal the whole-table results, with
and without a stop and restart from the checkpoint."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir
from tillpoint.plans import purchases as pur_jobs
from tillpoint.plans import regression as reg_jobs
from tillpoint.plans import streams
from tillpoint.plans import windows as win_jobs

PAIRS = [
    (streams.purchase_stream_batch_report, win_jobs.window_reports),
    (streams.purchase_stream_batch_ranking, win_jobs.window_rankings),
    (streams.purchase_stream_batch_head, win_jobs.window_heads),
    (streams.stream_batch_top_product, win_jobs.window_top_products),
    (streams.purchase_stream_user_updates, win_jobs.user_updates),
    (streams.purchase_stream_cumulative_users, win_jobs.cumulative_users),
    (streams.purchase_stream_user_totals, win_jobs.user_totals),
    (streams.purchase_stream_user_totals_restart, win_jobs.user_totals),
    (streams.approx_unique_users_per_hour, win_jobs.hourly_approx_users),
    (streams.point_feed_stream_batch_sizes, reg_jobs.point_feed_batch_sizes),
    (streams.online_regression_stream_weights, reg_jobs.online_regression_weights),
    (streams.online_regression_stream_predictions, reg_jobs.online_regression_predictions),
    (streams.online_regression_restart, reg_jobs.online_regression_final_weights),
    (streams.event_time_daily_stream, pur_jobs.event_time_daily_report),
]


@pytest.mark.parametrize("streamed,whole", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_table(spark, streamed, whole):
    path = data_dir("sf0.01")
    expected = whole(spark, path)
    assert_same(streamed(spark, path).select(*expected.columns), spark_rows(expected), digits=9)


def test_streamed_history_fingerprint(spark):
    from pyspark.sql import functions as F

    path = data_dir("sf0.01")

    def fingerprint(df):
        return (df.groupBy("window_start")
                .agg(F.count(F.lit(1)), F.sum("num_purchases"), F.sum("revenue"),
                     F.count_distinct("user_id")))

    expected = spark_rows(fingerprint(win_jobs.user_history(spark, path)))
    assert_same(fingerprint(streams.purchase_stream_user_history(spark, path)), expected)


@pytest.mark.parametrize("streamed,whole", [
    (streams.event_time_daily_stream, pur_jobs.event_time_daily_report),
    (streams.approx_unique_users_per_hour, win_jobs.hourly_approx_users),
    (streams.purchase_stream_user_updates, win_jobs.user_updates),
    (streams.purchase_stream_batch_report, win_jobs.window_reports),
    (streams.online_regression_restart, reg_jobs.online_regression_final_weights),
], ids=["event_time", "hourly", "updates", "report", "online_restart"])
def test_many_small_batches(spark, monkeypatch, streamed, whole):
    """Micro-batches of a few hundred rows cut windows at arbitrary points;
    held windows and state versions must still give the table's result."""
    monkeypatch.setattr(streams, "ROWS_PER_BATCH", 40 if streamed is streams.online_regression_restart else 1500)
    path = data_dir("sf0.01")
    expected = whole(spark, path)
    assert_same(streamed(spark, path).select(*expected.columns), spark_rows(expected), digits=9)


def test_stream_ingest_writes_each_message_once(spark):
    from tillpoint.plans import purchases as batch

    path = data_dir("sf0.01")
    expected = batch.purchase_feed_ingest(spark, path)
    got = streams.purchase_feed_stream_ingest(spark, path)
    assert_same(got.select(*expected.columns), spark_rows(expected))
    quarantine = batch.purchase_quarantine(spark, path)
    assert_same(streams.purchase_feed_stream_quarantine(spark, path).select(*quarantine.columns),
                spark_rows(quarantine))
    points = reg_jobs.point_feed_ingest(spark, path)
    assert_same(streams.point_feed_stream_ingest(spark, path).select(*points.columns), spark_rows(points))


def test_command_line_runner(spark, tmp_path):
    from tillpoint.__main__ import main

    out = tmp_path / "report"
    main(["purchase_report", "--input", data_dir("sf0.001"), "--output", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == 1 and rows[0].num_purchases > 0


@pytest.mark.parametrize("streamed,whole", [
    (streams.purchase_stream_batch_report, win_jobs.window_reports),
    (streams.purchase_stream_user_updates, win_jobs.user_updates),
    (streams.purchase_stream_user_totals_restart, win_jobs.user_totals),
    (streams.event_time_daily_stream, pur_jobs.event_time_daily_report),
    (streams.online_regression_stream_weights, reg_jobs.online_regression_weights),
], ids=["report", "updates", "totals_restart", "event_time", "online"])
def test_stream_equals_table_on_odd_rows(spark, streamed, whole):
    path = data_dir("odd")
    expected = whole(spark, path)
    assert_same(streamed(spark, path).select(*expected.columns), spark_rows(expected), digits=9)


@pytest.mark.parametrize("job", [
    streams.purchase_stream_batch_report, streams.purchase_stream_user_updates,
    streams.purchase_stream_cumulative_users, streams.event_time_daily_stream,
    streams.online_regression_stream_weights, streams.point_feed_stream_ingest,
], ids=lambda f: f.__name__)
def test_empty_feeds_give_empty_results(spark, tmp_path_factory, job):
    folder = tmp_path_factory.getbasetemp() / "empty-feeds"
    if not folder.exists():
        for table in ("purchase_feed", "point_feed"):
            (spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0)
             .write.parquet(str(folder / f"{table}.parquet")))
    out = job(spark, str(folder))
    assert out.count() == 0 and len(out.columns) >= 2


def test_online_model_kept_in_given_folder(spark, tmp_path):
    from tillpoint.streaming.batches import BatchStore

    model_dir = str(tmp_path / "model")
    final = {r.pos: r.weight for r in streams.online_regression_restart(spark, data_dir("sf0.01"), model_dir).collect()}
    stored = BatchStore(model_dir).read_version(spark, "model").first()["weights"]
    assert [final[i] for i in range(100)] == list(stored)


def test_several_files_share_a_micro_batch(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tillpoint.sources.tables import purchase_feed

    monkeypatch.setattr(streams, "ROWS_PER_FILE", 200)
    feed = purchase_feed(spark, data_dir("sf0.001"))
    seen = []

    def note(batch, batch_id):
        seen.append(batch.select("received_at", F.input_file_name().alias("file"))
                    .agg(F.count_distinct("file"), F.count(F.lit(1)), F.min("received_at"), F.max("received_at"))
                    .first())

    streams.FeedRun(spark, feed, "shared-batches").run(lambda stream: (stream.writeStream.foreachBatch(note), None))
    assert len(seen) == 2 and all(files > 1 for files, *_ in seen)
    assert sum(rows for _, rows, *_ in seen) == feed.count() and seen[0][3] <= seen[1][2]
