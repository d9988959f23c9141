"""Daily purchase report by the sender's clock, as a stream.

A purchase of day D (UTC date of ``sent_at``) counts when it reaches the
receiver before midnight ending D plus the allowed lateness; later ones are
counted as ``late_dropped``.  The feed arrives in ``received_at`` order, and
every message moves the clock on, malformed ones too.

Two queries read the stored messages (``tillpoint.streaming.arrivals``), so each
message counts once:

* ``on_time_query`` sums on-time purchases by day and user.  Each day has a window
  of arrival times that ends with its allowance; when the clock passes this end,
  Spark hands over the day's sums, which are final, and drops them from its state.
* ``late_query`` keeps one counter for each day, for as long as the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timing import day_end_plus, utc_date
from tillpoint.operators.purchases import MONEY
from tillpoint.streaming.arrivals import MESSAGES
from tillpoint.streaming.batches import BatchStore

# How far a sender's clock may be ahead of the receiver's.
MOST_AHEAD = "7 days"
DAYS_SCHEMA = "day date, num_purchases bigint, unique_users bigint, total_revenue decimal(28,2)"
LATE_SCHEMA = "day date, late_dropped bigint"


def _messages(spark: SparkSession, store: BatchStore) -> DataFrame:
    return spark.readStream.schema(MESSAGES).parquet(store.path("messages"))


def _on_time(allowed_lateness_seconds: int) -> Column:
    return F.col("received_at") < day_end_plus(F.col("day"), allowed_lateness_seconds)


def on_time_query(spark: SparkSession, store: BatchStore, allowed_lateness_seconds: int = 3600):
    """Writer of ``days``: each day's on-time figures, once, when they are final.

    Purchases dated more than ``MOST_AHEAD`` after their arrival are left out."""
    ends_with_allowance = F.window("received_at", MOST_AHEAD, "1 day", f"{allowed_lateness_seconds % 86400} seconds")
    # A filter on other columns would run before the clock sees the rows, so rows that
    # are no dated purchases get a day without a window instead.
    dated = F.when(F.col("reason").isNull(), utc_date("sent_at"))
    sums = (_messages(spark, store).withWatermark("received_at", "0 seconds")
            .withColumn("day", F.coalesce(dated, F.to_date(F.lit("0001-01-01"))))
            .where(_on_time(allowed_lateness_seconds))
            .withColumn("period", ends_with_allowance)
            .where(F.col("period.end") == day_end_plus(F.col("day"), allowed_lateness_seconds))
            .groupBy("period", "day", "user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")))

    def handle(closed: DataFrame, batch_id: int) -> None:
        store.write(closed.groupBy("day").agg(
            F.sum("n").alias("num_purchases"), F.count(F.lit(1)).alias("unique_users"),
            F.sum("rev").cast(MONEY).alias("total_revenue")), "days", batch_id)

    return sums.writeStream.outputMode("append").foreachBatch(handle)


def late_query(spark: SparkSession, store: BatchStore, allowed_lateness_seconds: int = 3600):
    """Writer of ``late_counts``: the too-late purchases of a day so far, whenever they grow."""
    late = (_messages(spark, store).where(F.col("reason").isNull() & F.col("sent_at").isNotNull())
            .withColumn("day", utc_date("sent_at")).where(~_on_time(allowed_lateness_seconds))
            .groupBy("day").agg(F.count(F.lit(1)).alias("late_dropped")))
    return (late.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: store.write(df, "late_counts", batch_id)))


def closing_message(feed: DataFrame, number: int) -> DataFrame:
    """A keepalive that arrives when no purchase of the feed can be on time any more,
    in the columns of the feed; no row if the feed is empty.

    Spark acts on the clock of one micro-batch in the next, so all days are final
    once a first and a second such message have been read one after the other."""
    last = feed.agg(F.max(F.greatest("received_at", "sent_at")).alias("last")).where("last is not null")
    values = {"msg_id": F.lit(-number), "received_at": F.col("last") + F.make_interval(days=F.lit(8 + number)),
              "sender": F.lit(""), "sent_at": F.lit(None), "line": F.lit("#keepalive")}
    return last.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in feed.schema])


def daily_report(store: BatchStore, spark: SparkSession) -> DataFrame:
    """Each final day with its late purchases so far; a day with late ones only
    shows zero figures."""
    days = store.read_all(spark, "days", DAYS_SCHEMA).drop("batch_id")
    late = store.read_all(spark, "late_counts", LATE_SCHEMA)
    late = late.groupBy("day").agg(F.max("late_dropped").alias("late_dropped"))
    return (days.join(late, "day", "full")
            .select("day",
                    F.coalesce("num_purchases", F.lit(0)).cast("bigint").alias("num_purchases"),
                    F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
                    F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
                    F.coalesce("late_dropped", F.lit(0)).cast("bigint").alias("late_dropped")))
