"""Per-window purchase jobs (whole-table form) against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.plans import window_sql as sql
from tillpoint.plans import windows as jobs

CASES = [
    (jobs.window_reports, sql.PURCHASE_STREAM_BATCH_REPORT_SQL),
    (jobs.window_rankings, sql.PURCHASE_STREAM_BATCH_RANKING_SQL),
    (jobs.window_top_products, sql.STREAM_BATCH_TOP_PRODUCT_SQL),
    (jobs.window_heads, sql.PURCHASE_STREAM_BATCH_HEAD_SQL),
    (jobs.user_totals, sql.PURCHASE_STREAM_USER_TOTALS_SQL),
    (jobs.user_updates, sql.PURCHASE_STREAM_USER_UPDATES_SQL),
    (jobs.cumulative_users, sql.PURCHASE_STREAM_CUMULATIVE_USERS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, folder):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path).execute(statement).fetchall())


def test_hourly_estimates_within_bound(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    exact = dict(con.execute("WITH " + sql.WINDOWS_CTE + """
        SELECT date_trunc('hour', received_at), count(DISTINCT user_id) FROM wp GROUP BY 1""").fetchall())
    got = jobs.hourly_approx_users(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.hour_start]
        assert abs(r.approx_unique_users - e) <= (2 if e < 40 else 0.05 * e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_fingerprint_matches_sql(spark, folder):
    """The history has windows x users rows; compare per-window counts and
    sums, which change if any row is missing, repeated or wrong."""
    path = data_dir(folder)
    got = (jobs.user_history(spark, path).groupBy("window_start")
           .agg(F.count(F.lit(1)), F.sum("num_purchases"), F.sum("revenue"),
                F.count_distinct("user_id")))
    want = duck(path).execute(f"""
        SELECT window_start, count(*), sum(num_purchases), sum(revenue), count(DISTINCT user_id)
        FROM ({sql.PURCHASE_STREAM_USER_HISTORY_SQL}) GROUP BY window_start""").fetchall()
    assert_same(got, want)
