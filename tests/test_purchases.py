"""Purchase jobs against their DuckDB statements, on sf0.01 and on the odd
tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from tillpoint.plans import purchase_sql as sql
from tillpoint.plans import purchases as jobs

CASES = [
    (jobs.purchase_feed_ingest, sql.PURCHASE_FEED_INGEST_SQL),
    (jobs.purchase_quarantine, sql.PURCHASE_QUARANTINE_SQL),
    (jobs.purchase_report, sql.PURCHASE_REPORT_SQL),
    (jobs.purchase_count, sql.PURCHASE_COUNT_SQL),
    (jobs.distinct_users, sql.DISTINCT_USERS_SQL),
    (jobs.unique_users, sql.UNIQUE_USERS_SQL),
    (jobs.total_revenue, sql.TOTAL_REVENUE_SQL),
    (jobs.product_counts, sql.PRODUCT_COUNTS_SQL),
    (jobs.product_ranking, sql.PRODUCT_RANKING_SQL),
    (jobs.top_product, sql.TOP_PRODUCT_SQL),
    (jobs.top_products_k, sql.TOP_PRODUCTS_K_SQL),
    (jobs.product_revenue, sql.PRODUCT_REVENUE_SQL),
    (jobs.user_revenue_top, sql.USER_REVENUE_TOP_SQL),
    (jobs.product_price_stats, sql.PRODUCT_PRICE_STATS_SQL),
    (jobs.repeat_product_buyers, sql.REPEAT_PRODUCT_BUYERS_SQL),
    (jobs.user_first_last_purchase, sql.USER_FIRST_LAST_PURCHASE_SQL),
    (jobs.refund_report, sql.REFUND_REPORT_SQL),
    (jobs.hourly_purchase_report, sql.HOURLY_PURCHASE_REPORT_SQL),
    (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    (jobs.event_time_daily_report, sql.EVENT_TIME_DAILY_REPORT_SQL),
    (jobs.product_name_variants, sql.PRODUCT_NAME_VARIANTS_SQL),
    (jobs.user_case_collisions, sql.USER_CASE_COLLISIONS_SQL),
    (jobs.redelivery_report, sql.REDELIVERY_REPORT_SQL),
    (jobs.sender_daily_counts, sql.SENDER_DAILY_COUNTS_SQL),
    (jobs.malformed_line_summary, sql.MALFORMED_LINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    assert_same(job(spark, path), duck(path).execute(statement).fetchall())


@pytest.mark.parametrize("job,statement", [
    (jobs.sender_daily_counts, sql.SENDER_DAILY_COUNTS_SQL),
    (jobs.hourly_purchase_report, sql.HOURLY_PURCHASE_REPORT_SQL),
    (jobs.event_time_daily_report, sql.EVENT_TIME_DAILY_REPORT_SQL),
], ids=["sender_daily", "hourly", "event_time"])
def test_days_and_hours_are_utc_in_any_session_zone(spark, job, statement):
    from tests.conftest import data_dir

    path = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = job(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(spark.createDataFrame(got, job(spark, path).schema), duck(path).execute(statement).fetchall())
