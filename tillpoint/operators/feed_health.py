"""Feed monitoring: redeliveries, per-till quality and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.timing import utc_date
from tillpoint.operators.purchases import MONEY, classified, lag_seconds


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the number of copies.
    Copies are identical rows, so sender and arrival can be keys too, which
    keeps this a hash aggregation."""
    return (feed.groupBy("msg_id", "sender", "received_at")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def sender_daily_counts(feed: DataFrame) -> DataFrame:
    """Valid and malformed deliveries and valid revenue per till and UTC
    arrival day."""
    valid = F.col("reason").isNull()
    return (classified(feed, also=("sender",))
            .groupBy("sender", utc_date("received_at").alias("day"))
            .agg(F.count(F.when(valid, 1)).alias("purchases"),
                 F.count(F.when(~valid, 1)).alias("malformed"),
                 F.coalesce(F.sum(F.when(valid, F.col("price"))), F.lit(0)).cast(MONEY)
                 .alias("revenue")))


def malformed_line_summary(feed: DataFrame) -> DataFrame:
    """Malformed deliveries per till and reason, with their share of all the
    till's deliveries.  One aggregation over (sender, reason); the till total
    is a sum over that till's few aggregated rows."""
    per_reason = (classified(feed, also=("sender",)).groupBy("sender", "reason")
                  .agg(F.count(F.lit(1)).alias("lines")))
    till_total = F.sum("lines").over(Window.partitionBy("sender"))
    return (per_reason.withColumn("share", F.col("lines") / till_total)
            .where(F.col("reason").isNotNull())
            .select("sender", "reason", "lines", "share"))


def arrival_lag_quantiles(p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of arrival lag per till, from
    mergeable quantile summaries (partial aggregation per partition)."""
    lag = lag_seconds("sent_at", "received_at")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (p.where(F.col("sent_at").isNotNull())
            .groupBy("sender")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sender", "n", F.col("_q")[0].alias("lag_p50"),
                    F.col("_q")[1].alias("lag_p99")))
