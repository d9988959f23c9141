"""Purchase feed ingest and the purchase reports.

A purchase line is ``user,product,price``: split at every comma with no
quoting or trimming, the first three fields used and any later ones ignored.
User and product keep their exact text (case, spaces and Unicode form all
matter; empty fields stay empty strings).  The price is the third field with
surrounding white space removed, read as a decimal literal and rounded half
away from zero to DECIMAL(18,2).  Lines with fewer than three fields, or a
price that is not a finite literal fitting DECIMAL(18,2), are malformed.

The feed redelivers messages: rows sharing a ``msg_id`` are identical
copies and count as one delivery.  ``deliveries`` removes the copies with a
map-side partial dedup followed by one shuffle on ``msg_id``; every report
starts from ``purchases`` (the valid deliveries), so Catalyst prunes the
scan to the columns each report needs.

All sums stay in decimal, so revenue never depends on partitioning or row
order; ``sum`` over DECIMAL(18,2) yields DECIMAL(28,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import field, nfc, parse_decimal, split_fields, strip_padding
from tillpoint.functions.timing import day_end_plus, hour_start, utc_date
from tillpoint.operators.ranking import number_rows, top_k

MONEY = "decimal(28,2)"

TOO_FEW_FIELDS = "too_few_fields"
BAD_PRICE = "bad_price"


def deliveries(feed: DataFrame, key: str = "msg_id", line_col: str = "line",
               also: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``key``.  Redelivered copies are identical rows,
    so the key and the line together identify a delivery: keying the dedup on
    both keeps it a hash aggregation with no string buffers, and any other
    column a report needs rides along as a fixed-width ``first`` (or is
    pruned away).  String columns a report needs go in ``also``, as keys."""
    return feed.dropDuplicates([key, line_col, *also])


def parse_purchase_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``product``, ``price`` and ``reason`` (NULL when the
    line is valid, else 'too_few_fields' or 'bad_price')."""
    return (feed
            .withColumn("_fields", split_fields(line_col, ","))
            .withColumn("user_id", field(F.col("_fields"), 0))
            .withColumn("product", field(F.col("_fields"), 1))
            .withColumn("price", parse_decimal(field(F.col("_fields"), 2)))
            .withColumn("reason",
                        F.when(F.size("_fields") < 3, F.lit(TOO_FEW_FIELDS))
                        .when(F.col("price").isNull(), F.lit(BAD_PRICE)))
            .drop("_fields"))


def classified(feed: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Deliveries with the parsed fields and their ``reason``."""
    return parse_purchase_lines(deliveries(feed, also=also))


def purchases(feed: DataFrame, texts: tuple[str, ...] = ("user_id", "product")) -> DataFrame:
    """The typed purchases table: one row per valid delivery.

    Columns: msg_id, received_at, sent_at, price and the named texts (of
    user_id, product and sender).  Lines are parsed before the copies go, so the
    shuffle carries only what a report uses: the texts as keys, which keeps the
    dedup a hash aggregation, and fixed-width columns that Catalyst prunes."""
    keep = [c for c in ("msg_id", "received_at", "sent_at") if c in feed.columns]
    return (parse_purchase_lines(feed).where(F.col("reason").isNull())
            .select(*keep, "price", *texts).dropDuplicates(["msg_id", *texts]))


def quarantine(feed: DataFrame) -> DataFrame:
    """Malformed deliveries with the exact line and the reason."""
    return (classified(feed, also=("sender",)).where(F.col("reason").isNotNull())
            .select("msg_id", "received_at", "sender", "line", "reason"))


# -- whole-table reports ----------------------------------------------------

def _money_total(c: str = "price"):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def purchase_count(p: DataFrame) -> DataFrame:
    return p.agg(F.count(F.lit(1)).alias("num_purchases"))


def distinct_users(p: DataFrame) -> DataFrame:
    return p.select("user_id").distinct()


def unique_users(p: DataFrame) -> DataFrame:
    return p.agg(F.count_distinct("user_id").alias("unique_users"))


def total_revenue(p: DataFrame) -> DataFrame:
    return p.agg(_money_total().alias("total_revenue"))


def product_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("product").agg(F.count(F.lit(1)).alias("purchases"))


def popularity():
    """Most purchases first; ties to the smaller product text (binary UTF-8
    order is code point order)."""
    return [F.col("purchases").desc(), F.col("product").asc()]


def product_ranking(p: DataFrame) -> DataFrame:
    """Every product numbered by popularity."""
    ranked = number_rows(product_counts(p), popularity(), "rank")
    return ranked.select("rank", "product", "purchases")


def top_products(p: DataFrame, k: int = 10) -> DataFrame:
    return top_k(product_counts(p), popularity(), k).select("rank", "product", "purchases")


def top_product(p: DataFrame) -> DataFrame:
    return product_counts(p).orderBy(*popularity()).limit(1)


def purchase_report(p: DataFrame) -> DataFrame:
    """One row: num_purchases, unique_users, total_revenue, top_product,
    top_product_purchases.  With no purchases: 0, 0, 0.00, NULL, NULL."""
    totals = p.agg(F.count(F.lit(1)).alias("num_purchases"),
                   F.count_distinct("user_id").alias("unique_users"),
                   _money_total().alias("total_revenue"))
    top = top_product(p).select(F.col("product").alias("top_product"),
                                F.col("purchases").alias("top_product_purchases"))
    # both sides hold at most one row
    return totals.join(top, F.lit(True), "left")


def product_revenue(p: DataFrame) -> DataFrame:
    return p.groupBy("product").agg(F.count(F.lit(1)).alias("purchases"),
                                    F.sum("price").cast(MONEY).alias("revenue"))


def user_revenue_top(p: DataFrame, k: int = 100) -> DataFrame:
    per_user = p.groupBy("user_id").agg(F.sum("price").cast(MONEY).alias("revenue"),
                                        F.count(F.lit(1)).alias("num_purchases"))
    order = [F.col("revenue").desc(), F.col("user_id").asc()]
    return top_k(per_user, order, k).select("rank", "user_id", "revenue", "num_purchases")


def product_price_stats(p: DataFrame) -> DataFrame:
    return p.groupBy("product").agg(F.min("price").alias("min_price"),
                                    F.max("price").alias("max_price"),
                                    F.avg(F.col("price").cast("double")).alias("avg_price"))


def repeat_product_buyers(p: DataFrame) -> DataFrame:
    return (p.groupBy("user_id", "product")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").cast(MONEY).alias("revenue"))
            .where(F.col("purchases") >= 2))


def user_first_last_purchase(p: DataFrame) -> DataFrame:
    return p.groupBy("user_id").agg(F.min("received_at").alias("first_at"),
                                    F.max("received_at").alias("last_at"),
                                    F.count(F.lit(1)).alias("num_purchases"),
                                    F.count_distinct("product").alias("distinct_products"))


def refund_report(p: DataFrame) -> DataFrame:
    negative = F.col("price") < 0
    return (p.groupBy("product")
            .agg(F.count(F.when(negative, 1)).alias("refunds"),
                 F.sum(F.when(negative, F.col("price"))).cast(MONEY).alias("refunded"),
                 F.count(F.when(~negative, 1)).alias("sold"))
            .where(F.col("refunds") > 0))


def hourly_purchase_report(p: DataFrame) -> DataFrame:
    return (p.groupBy(hour_start("received_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.count_distinct("user_id").alias("unique_users"),
                 _money_total().alias("total_revenue")))


def late_arrivals(p: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    lag = lag_seconds("sent_at", "received_at")
    return (p.where(F.col("sent_at").isNotNull())
            .select("msg_id", "sender", "sent_at", "received_at", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > threshold_seconds))


def lag_seconds(start: str, end: str):
    """end - start in seconds, microseconds as the fraction."""
    return ((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0))


def event_time_daily_report(p: DataFrame, allowed_lateness_seconds: float = 3600) -> DataFrame:
    """Daily report by the sender's clock.  A purchase of day D counts when
    it reached the receiver before the midnight ending D plus the allowed
    lateness; later ones are reported as ``late_dropped`` for D."""
    day = utc_date("sent_at")
    deadline = day_end_plus(F.col("day"), allowed_lateness_seconds)
    rows = (p.where(F.col("sent_at").isNotNull())
            .withColumn("day", day)
            .withColumn("on_time", F.col("received_at") < deadline))
    counted = F.col("on_time")
    return (rows.groupBy("day")
            .agg(F.count(F.when(counted, 1)).alias("num_purchases"),
                 F.count_distinct(F.when(counted, F.col("user_id"))).alias("unique_users"),
                 F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0)).cast(MONEY)
                 .alias("total_revenue"),
                 F.count(F.when(~counted, 1)).alias("late_dropped")))


def product_name_variants(p: DataFrame) -> DataFrame:
    """Product texts that differ only in Unicode normalisation form."""
    per_text = p.groupBy(F.col("product").alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_text.groupBy(nfc(F.col("_text")).alias("nfc_name"))
            .agg(F.array_sort(F.collect_list("_text")).alias("variants"),
                 F.sum("_n").cast("bigint").alias("purchases"))
            .where(F.size("variants") >= 2))


def user_case_collisions(p: DataFrame) -> DataFrame:
    """User ids that differ only in case or surrounding white space."""
    per_text = p.groupBy(F.col("user_id").alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    return (per_text.groupBy(F.lower(strip_padding(F.col("_text"))).alias("norm_user"))
            .agg(F.array_sort(F.collect_list("_text")).alias("variants"),
                 F.sum("_n").cast("bigint").alias("purchases"))
            .where(F.size("variants") >= 2))
