"""Batch purchase jobs over the ``purchase_feed`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import baskets, feed_health, purchases as ops, sketches
from tillpoint.sources.tables import purchase_feed


def _purchases(spark: SparkSession, data_dir: str,
               texts: tuple[str, ...] = ("user_id", "product")) -> DataFrame:
    return ops.purchases(purchase_feed(spark, data_dir), texts)


def purchase_feed_ingest(spark, data_dir):
    """Typed purchases, one row per valid delivery."""
    return _purchases(spark, data_dir, ("sender", "user_id", "product")).select(
        "msg_id", "received_at", "sender", "sent_at", "user_id", "product", "price")


def purchase_quarantine(spark, data_dir):
    """Malformed deliveries with the reason."""
    return ops.quarantine(purchase_feed(spark, data_dir))


def purchase_report(spark, data_dir):
    """One row: purchases, unique users, revenue and the most purchased product with its count."""
    return ops.purchase_report(_purchases(spark, data_dir))


def purchase_count(spark, data_dir):
    """Number of purchases (valid deliveries; copies of a message count once)."""
    return ops.purchase_count(_purchases(spark, data_dir, ()))


def distinct_users(spark, data_dir):
    """Every user id (exact text) with at least one purchase."""
    return ops.distinct_users(_purchases(spark, data_dir, ("user_id",)))


def unique_users(spark, data_dir):
    """Exact number of distinct purchasing users."""
    return ops.unique_users(_purchases(spark, data_dir, ("user_id",)))


def total_revenue(spark, data_dir):
    """Exact decimal sum of all prices, refunds included."""
    return ops.total_revenue(_purchases(spark, data_dir, ()))


def product_counts(spark, data_dir):
    """Purchases per product."""
    return ops.product_counts(_purchases(spark, data_dir, ("product",)))


def product_ranking(spark, data_dir):
    """All products numbered by purchases, most first, ties to the smaller name."""
    return ops.product_ranking(_purchases(spark, data_dir, ("product",)))


def top_product(spark, data_dir):
    """The most purchased product and its count (no row without purchases)."""
    return ops.top_product(_purchases(spark, data_dir, ("product",)))


def top_products_k(spark, data_dir, k: int = 10):
    """The k most purchased products, numbered 1..k."""
    return ops.top_products(_purchases(spark, data_dir, ("product",)), k)


def product_revenue(spark, data_dir):
    """Purchases and exact revenue per product."""
    return ops.product_revenue(_purchases(spark, data_dir, ("product",)))


def user_revenue_top(spark, data_dir, k: int = 100):
    """The k users with the highest revenue, numbered, with purchase counts."""
    return ops.user_revenue_top(_purchases(spark, data_dir, ("user_id",)), k)


def product_price_stats(spark, data_dir):
    """Lowest, highest and mean price per product."""
    return ops.product_price_stats(_purchases(spark, data_dir, ("product",)))


def repeat_product_buyers(spark, data_dir):
    """User and product pairs bought at least twice, with spend."""
    return ops.repeat_product_buyers(_purchases(spark, data_dir))


def user_first_last_purchase(spark, data_dir):
    """First and last arrival, purchases and distinct products per user."""
    return ops.user_first_last_purchase(_purchases(spark, data_dir))


def products_bought_together(spark, data_dir, k: int = 10):
    """For each product, the k products whose buyers overlap most with its own."""
    return baskets.bought_together(baskets.buyers(_purchases(spark, data_dir)), k)


def product_recommendations(spark, data_dir, k: int = 10):
    """For each user, k products not bought yet, from what buyers of the same products bought."""
    return baskets.recommendations(baskets.buyers(_purchases(spark, data_dir)), k)


def refund_report(spark, data_dir):
    """Products with refunds: refund count and sum, and non-negative sales."""
    return ops.refund_report(_purchases(spark, data_dir, ("product",)))


def hourly_purchase_report(spark, data_dir):
    """Purchases, unique users and revenue per arrival hour (UTC)."""
    return ops.hourly_purchase_report(_purchases(spark, data_dir, ("user_id",)))


def late_arrivals(spark, data_dir):
    """Purchases that reached the receiver more than ten minutes after sending."""
    return ops.late_arrivals(_purchases(spark, data_dir, ("sender",)))


def event_time_daily_report(spark, data_dir):
    """Daily report by the sender clock, with purchases later than one hour past the day counted apart."""
    return ops.event_time_daily_report(_purchases(spark, data_dir, ("user_id",)))


def product_name_variants(spark, data_dir):
    """Product names that differ only in Unicode normalisation form."""
    return ops.product_name_variants(_purchases(spark, data_dir, ("product",)))


def user_case_collisions(spark, data_dir):
    """User ids that differ only in case or surrounding white space."""
    return ops.user_case_collisions(_purchases(spark, data_dir, ("user_id",)))


def redelivery_report(spark, data_dir):
    """Messages the feed delivered more than once, with their copy counts."""
    return feed_health.redelivery_report(purchase_feed(spark, data_dir))


def sender_daily_counts(spark, data_dir):
    """Valid and malformed messages and revenue per till and arrival day."""
    return feed_health.sender_daily_counts(purchase_feed(spark, data_dir))


def malformed_line_summary(spark, data_dir):
    """Malformed messages per till and reason, with their share of the till."""
    return feed_health.malformed_line_summary(purchase_feed(spark, data_dir))


def arrival_lag_quantiles(spark, data_dir):
    """Approximate median and 99th percentile of arrival lag per till."""
    return feed_health.arrival_lag_quantiles(_purchases(spark, data_dir, ("sender",)))


def approx_unique_users(spark, data_dir):
    """HyperLogLog estimate of distinct purchasing users."""
    return sketches.approx_unique_users(_purchases(spark, data_dir, ("user_id",)))


def approx_top_products(spark, data_dir, k: int = 10):
    """k of the most purchased products with estimated counts, from a fixed number of counters."""
    return sketches.approx_top_products(_purchases(spark, data_dir, ("product",)), k)


def approx_price_quantiles(spark, data_dir):
    """Approximate price quantiles (1%, 25%, 50%, 75%, 99%)."""
    return sketches.approx_price_quantiles(_purchases(spark, data_dir, ()))
