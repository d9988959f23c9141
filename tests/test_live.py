"""Jobs on a growing folder go on where they stopped, count every message once,
and correct their results when messages come late."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir, duck
from tillpoint.plans import live, purchases, window_sql, windows
from tillpoint.sources.tables import purchase_feed


def _shuffled_parts(spark, folder: str, parts: int = 4):
    """The feed dealt out at random, each part with copies of messages of the one before."""
    feed = purchase_feed(spark, folder)
    place = F.pmod(F.xxhash64("msg_id"), F.lit(parts))
    copied = F.pmod(F.xxhash64("msg_id", F.lit(1)), F.lit(9)) == 0
    for i in range(parts):
        yield feed.where((place == i) | ((place == i - 1) & copied))


def test_files_added_between_runs_count_once(spark, tmp_path):
    feed = purchase_feed(spark, data_dir("sf0.001"))
    cut = feed.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = F.unix_micros("received_at") <= cut
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    # the later half arrives first, so that most purchases of the second run are late
    feed.where(~early).write.mode("append").parquet(source)
    live.live_user_totals(spark, source, work)
    feed.where(early).write.mode("append").parquet(source)
    for _ in range(2):
        totals = live.live_user_totals(spark, source, work)
        assert (sorted(map(tuple, totals.select("user_id", "num_purchases", "revenue").collect()))
                == sorted(map(tuple, windows.user_totals(spark, data_dir("sf0.001"))
                              .select("user_id", "num_purchases", "revenue").collect())))
    assert totals.agg(F.sum("num_purchases")).first()[0] == purchases.purchase_count(
        spark, data_dir("sf0.001")).first()[0]


def _windows(output: str):
    return lambda spark, source, work: live.live_windows(spark, source, work, output)


@pytest.mark.parametrize("job, whole", [
    (live.live_window_report, windows.window_reports),
    (_windows("ranking"), windows.window_rankings),
    (_windows("top_product"), windows.window_top_products),
    (_windows("head"), windows.window_heads),
    (live.live_purchase_report, windows.running_reports),
    (live.live_user_totals, windows.user_totals),
], ids=["window_report", "ranking", "top_product", "head", "purchase_report", "user_totals"])
def test_late_and_copied_messages_correct_the_results(spark, tmp_path, job, whole):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for part in _shuffled_parts(spark, data_dir("sf0.001")):
        part.write.mode("append").parquet(source)
        found = job(spark, source, work)
    expected = whole(spark, data_dir("sf0.001"))
    assert_same(found.select(*expected.columns), spark_rows(expected))


def test_purchase_report_goes_on_in_a_new_process(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    first, *rest = _shuffled_parts(spark, data_dir("sf0.001"), 2)
    first.write.parquet(source)
    subprocess.run([sys.executable, "-m", "tillpoint", "live_purchase_report", "--master", "local[2]",
                    "--input", source, "--work", work, "--output", str(tmp_path / "out")], check=True)
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    rest[0].write.mode("append").parquet(source)
    found = live.live_purchase_report(spark, source, work, files_per_batch=1)
    expected = windows.running_reports(spark, data_dir("sf0.001"))
    assert_same(found.select(*expected.columns), spark_rows(expected))
    quarantined = spark.read.parquet(f"{work}/results/quarantine").drop("batch_id")
    assert_same(quarantined, spark_rows(purchases.purchase_quarantine(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purchase_report_after_each_window(spark, scale):
    expected = duck(data_dir(scale)).execute(window_sql.PURCHASE_LIVE_REPORT_SQL).fetchall()
    found = live.purchase_live_report(spark, data_dir(scale))
    assert_same(found, expected)
    last = found.orderBy(F.desc("window_start")).first()
    assert last[1:] == purchases.purchase_report(spark, data_dir(scale)).first()


def test_a_folder_without_rows(spark, tmp_path):
    source = str(tmp_path / "source")
    purchase_feed(spark, data_dir("sf0.001")).limit(0).write.parquet(source)
    for job in (live.live_window_report, live.live_purchase_report, live.live_user_totals):
        assert job(spark, source, str(tmp_path / job.__name__)).count() == 0
