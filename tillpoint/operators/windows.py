"""Per-window purchase reports and running per-user totals.

A window is ``received_at`` floored to 10 seconds since the epoch: the
micro-batches of the live purchase stream.  Every function takes classified
deliveries (``purchases.classified`` plus a ``window_start`` column) or the
valid purchases, so it serves a whole table and one streamed micro-batch
alike.

Ranking inside a window uses a window function partitioned by
``window_start``; filters on its row number let Spark apply a partial
per-window limit before the shuffle.  Running totals are partitioned by
user: a hot user holds at most one aggregated row per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.timing import hour_start, utc_date, window_start
from tillpoint.operators.purchases import MONEY, classified
from tillpoint.operators.sketches import sketched

WINDOW_SECONDS = 10
# Rows of the user history that one task makes.
HISTORY_PART_ROWS = 10_000_000


def windowed_deliveries(feed: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Classified deliveries (valid or not) tagged with their window."""
    return classified(feed).withColumn("window_start", window_start("received_at", seconds))


def valid(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull())


def _popular_first():
    return [F.col("purchases").desc(), F.col("product").asc()]


def window_product_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("window_start", "product").agg(F.count(F.lit(1)).alias("purchases"))


def window_ranking(p: DataFrame) -> DataFrame:
    """Every product of each window numbered by purchases, ties to the
    smaller product."""
    order = Window.partitionBy("window_start").orderBy(*_popular_first())
    return (window_product_counts(p)
            .withColumn("rank", F.row_number().over(order).cast("bigint"))
            .select("window_start", "rank", "product", "purchases"))


def window_top_product(p: DataFrame) -> DataFrame:
    return (window_ranking(p).where(F.col("rank") == 1)
            .select("window_start", "product", "purchases"))


def window_report(rows: DataFrame) -> DataFrame:
    """One row per window holding any delivery: purchases, unique users,
    revenue and top product over its valid purchases; 0, 0, 0.00, NULL,
    NULL for a window of malformed lines only.  Both aggregations count valid
    rows conditionally rather than filtering, so they share one dedup of
    the feed."""
    ok = F.col("reason").isNull()
    totals = (rows.groupBy("window_start")
              .agg(F.count(F.when(ok, 1)).alias("num_purchases"),
                   F.count_distinct(F.when(ok, F.col("user_id"))).alias("unique_users"),
                   F.coalesce(F.sum(F.when(ok, F.col("price"))), F.lit(0)).cast(MONEY)
                   .alias("total_revenue")))
    per_product = (rows.groupBy("window_start", "product")
                   .agg(F.count(F.when(ok, 1)).alias("purchases"))
                   .where(F.col("purchases") > 0))
    order = Window.partitionBy("window_start").orderBy(*_popular_first())
    top = (per_product.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
           .select("window_start", F.col("product").alias("top_product"),
                   F.col("purchases").alias("top_product_purchases")))
    return totals.join(top, "window_start", "left")


def running_report(p: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """For each window with purchases, the purchase report over it and all windows
    before it.

    ``earlier`` holds purchases from before these as sums (n, revenue) by user
    (product is NULL) and by product (user_id is NULL).

    A product's purchases so far only grow, so the most purchased one after a
    window has the largest count reached in any window up to it; every window
    contributes its best product, and a running minimum over these finds it."""
    totals = p.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"))
    first = p.groupBy("user_id").agg(F.min("window_start").alias("window_start"))
    running = Window.partitionBy("product").orderBy("window_start")
    counts = window_product_counts(p).withColumn("so_far", F.sum("purchases").over(running))
    if earlier is not None:
        by_user, by_product = earlier.where("user_id is not null"), earlier.where("product is not null")
        by_product = by_product.groupBy("product").agg(F.sum("n").alias("before"))
        users = by_user.select("user_id").distinct()
        first = first.join(users, "user_id", "left_anti")
        counts = (counts.join(by_product, "product", "left")
                  .withColumn("so_far", F.col("so_far") + F.coalesce("before", F.lit(0))))
    best = F.min(F.struct((-F.col("so_far")).alias("minus"), "product")).alias("best")
    rows = (totals.join(first.groupBy("window_start").agg(F.count(F.lit(1)).alias("users")),
                        "window_start", "left")
            .join(counts.groupBy("window_start").agg(best), "window_start")
            .select(utc_date("window_start").alias("day"), "window_start", "n",
                    F.coalesce("users", F.lit(0)).alias("users"), "rev", "best"))
    sums = [F.sum("n").alias("n0"), F.sum("users").alias("users0"), F.sum("rev").alias("rev0"),
            F.min("best").alias("best0")]
    days = rows.groupBy("day").agg(*sums)
    if earlier is not None:
        # One row without a day, which comes before all days.
        before = (by_user.agg(F.sum("n").alias("n0"), F.sum("revenue").alias("rev0"))
                  .join(users.agg(F.count(F.lit(1)).alias("users0")), F.lit(True))
                  .join(by_product.withColumnRenamed("before", "so_far").agg(best.alias("best0")), F.lit(True))
                  .withColumn("day", F.lit(None).cast("date")))
        days = days.unionByName(before)
    # One row a day is left: a window over all of them is small.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("day", *[F.sum(c).over(until).alias(c) for c in ("n0", "users0", "rev0")],
                          F.min("best0").over(until).alias("best0"))
    so_far = Window.partitionBy("day").orderBy("window_start")

    def total(name: str) -> Column:
        return F.sum(name).over(so_far) + F.coalesce(F.col(f"{name}0"), F.lit(0))

    return (rows.join(offsets, "day")
            .select("window_start", total("n").alias("num_purchases"), total("users").alias("unique_users"),
                    total("rev").cast(MONEY).alias("total_revenue"),
                    F.least(F.min("best").over(so_far), F.col("best0")).alias("top"))
            .select("window_start", "num_purchases", "unique_users", "total_revenue",
                    F.col("top.product").alias("top_product"),
                    (-F.col("top.minus")).alias("top_product_purchases")))


def window_head(p: DataFrame, n: int = 10) -> DataFrame:
    """The n purchases with the smallest msg_id in each window."""
    order = Window.partitionBy("window_start").orderBy("msg_id")
    return (p.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
            .select("window_start", "msg_id", "user_id", "product", "price"))


def user_window_contributions(p: DataFrame) -> DataFrame:
    """Purchases and revenue per user and window (the unit of state change)."""
    return (p.groupBy("window_start", "user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")))


def user_updates(p: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """For each window and each user who bought in it, the user's totals up
    to and including that window.  ``prior`` (user_id, num_purchases,
    revenue) holds totals from before these rows, if any."""
    running = Window.partitionBy("user_id").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (user_window_contributions(p)
           .withColumn("num_purchases", F.sum("n").over(running))
           .withColumn("revenue", F.sum("rev").over(running)))
    if prior is not None:
        before = prior.select("user_id", F.col("num_purchases").alias("_pn"),
                              F.col("revenue").alias("_pr"))
        out = (out.join(before, "user_id", "left")
               .withColumn("num_purchases", F.col("num_purchases") + F.coalesce("_pn", F.lit(0)))
               .withColumn("revenue", F.col("revenue") + F.coalesce("_pr", F.lit(0))))
    return out.select("window_start", "user_id", F.col("num_purchases").cast("bigint"),
                      F.col("revenue").cast(MONEY))


def merge_totals(prior: DataFrame | None, p: DataFrame) -> DataFrame:
    """Per-user totals after adding purchases ``p`` to ``prior``."""
    batch = user_totals(p)
    if prior is None:
        return batch
    return (prior.select("user_id", "num_purchases", "revenue").unionByName(batch)
            .groupBy("user_id").agg(F.sum("num_purchases").cast("bigint").alias("num_purchases"),
                                    F.sum("revenue").cast(MONEY).alias("revenue")))


def user_totals(p: DataFrame) -> DataFrame:
    return p.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_purchases"),
                                    F.sum("price").cast(MONEY).alias("revenue"))


def numbered_windows(windows: DataFrame) -> DataFrame:
    """Distinct ``window_start`` values numbered 0, 1, ... in time order.
    Numbers are offsets within a day plus the count of earlier days' windows
    (a prefix over one row per day), so no step sorts all windows in one
    task."""
    w = windows.select("window_start").distinct().withColumn("_day", utc_date("window_start"))
    in_day = w.withColumn("_i", F.row_number().over(
        Window.partitionBy("_day").orderBy("window_start")) - 1)
    per_day = w.groupBy("_day").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_day.select("_day", F.coalesce(F.sum("_c").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (in_day.join(offsets, "_day")
            .select("window_start", (F.col("_i") + F.col("_off")).cast("bigint").alias("window_no")))


def user_history(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """After each window holding any delivery, every user seen so far with
    totals up to that window (idle users included).

    Each update row of a user covers the windows from its own up to the
    user's next update; the covered window numbers are generated by
    ``sequence`` and mapped back to timestamps, so the output is produced
    directly, without pairing users with windows.  It is far larger than its
    input: only the covered spans are shuffled, into parts of similar output, and
    the window of each number is looked up in a broadcast table (one row for each
    10 seconds of the feed)."""
    numbered = numbered_windows(rows).checkpoint()
    last_no = numbered.agg(F.max("window_no")).first()[0]
    if last_no is None:
        return updates.select("window_start", "user_id", "num_purchases", "revenue").limit(0)
    changes = updates.join(numbered, "window_start").select(
        "user_id", "window_no", "num_purchases", "revenue")
    nxt = Window.partitionBy("user_id").orderBy("window_no")
    until = F.coalesce(F.lead("window_no").over(nxt) - 1, F.lit(last_no).cast("bigint"))
    spans = changes.withColumn("_until", until).checkpoint()
    covers = spans.agg(F.sum(F.col("_until") - F.col("window_no") + 1)).first()[0] or 0
    covered = (spans.repartition(1 + covers // HISTORY_PART_ROWS)
               .select("user_id", "num_purchases", "revenue",
                       F.explode(F.sequence("window_no", "_until")).alias("window_no")))
    return (covered.join(F.broadcast(numbered), "window_no")
            .select("window_start", "user_id", "num_purchases", "revenue"))


def cumulative_users(p: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Per window with purchases: users whose first purchase falls in it, and
    distinct users seen up to it (a running sum, day prefix + in-day).
    ``seen`` lists users met before these rows."""
    first = p.groupBy("user_id").agg(F.min("window_start").alias("window_start"))
    base = 0
    if seen is not None:
        first = first.join(seen.select("user_id"), "user_id", "left_anti")
        base = seen.count()
    new = first.groupBy("window_start").agg(F.count(F.lit(1)).alias("new_users"))
    windows = p.select("window_start").distinct()
    per_window = (windows.join(new, "window_start", "left")
                  .withColumn("new_users", F.coalesce("new_users", F.lit(0)))
                  .withColumn("_day", utc_date("window_start")))
    in_day = per_window.withColumn("_run", F.sum("new_users").over(
        Window.partitionBy("_day").orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    day_totals = per_window.groupBy("_day").agg(F.sum("new_users").alias("_t"))
    offsets = day_totals.select("_day", F.coalesce(F.sum("_t").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (in_day.join(offsets, "_day")
            .select("window_start", F.col("new_users").cast("bigint"),
                    (F.col("_run") + F.col("_off") + F.lit(base)).cast("bigint")
                    .alias("users_so_far")))


def hourly_approx_users(p: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per arrival hour: exact purchases and a HyperLogLog estimate of
    distinct users (lg_k = 16: about 0.4% relative standard error; small
    counts are near exact in the sketch's list mode)."""
    return (p.groupBy(hour_start("received_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("num_purchases"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(sketched("user_id"), lg_k)).cast("bigint")
                 .alias("approx_unique_users")))
