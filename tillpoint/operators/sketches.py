"""Approximate reports backed by mergeable sketches.

Each sketch is built per partition and merged during the shuffle, so
memory per task is fixed by the sketch size, not by the data:

* distinct users: HyperLogLog (``hll_sketch_agg``), idempotent under the
  feed's redelivered copies;
* frequent products: Misra-Gries counters;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16  # 65,536 buckets: relative standard error about 0.4%


def sketched(text: str) -> Column:
    """A text as the HyperLogLog sketch takes it; the sketch skips empty ones."""
    return F.concat(F.lit("="), F.col(text))


def approx_unique_users(p: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(sketched("user_id"), lg_k)
    return p.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
                 .alias("approx_unique_users"))


def merge_counters(counts: pd.Series, most: int) -> pd.Series:
    """At most ``most`` of the counts, each too small by the same amount at most.

    The largest count that has no place is taken off all others.  As it goes off
    ``most`` + 1 counts each time, all that is ever taken off a product is at most
    the number of purchases by ``most`` + 1.  Counters at 0 stay while there is
    place, so that there are always products to return."""
    if len(counts) <= most:
        return counts
    counts = counts.sort_index().sort_values(ascending=False, kind="stable")
    return (counts.iloc[:most] - counts.iloc[most]).clip(lower=0)


def _counters(most: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            new = batch.groupby("product")["n"].sum()
            kept = merge_counters(kept.add(new, fill_value=0).astype("int64"), most)
        yield pd.DataFrame({"product": kept.index.astype(str), "n": kept.to_numpy()})
    return count


def approx_top_products(p: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """k products that are among the most purchased, with estimated purchases.

    Each task keeps 1 / ``error`` counters, however many products there are, and
    their counters are merged in the same way.  An estimate is never too large, and
    too small by ``error`` times the number of purchases at most; a product that
    outsells a returned one by twice as much is returned itself."""
    counters = _counters(max(k, math.ceil(1 / error)))
    schema = "product string, n bigint"
    parts = p.select("product", F.lit(1).cast("bigint").alias("n")).mapInPandas(counters, schema)
    merged = parts.repartition(1).mapInPandas(counters, schema)
    return (merged.orderBy(F.desc("n"), "product").limit(k)
            .select("product", F.col("n").alias("est_purchases")))


PRICE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_price_quantiles(p: DataFrame, probabilities=None, accuracy: int = 10000) -> DataFrame:
    probs = list(probabilities or PRICE_QUANTILES)
    values = p.agg(F.percentile_approx("price", probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in probs]).alias("p"),
                         F.col("_v").alias("price"))
    return (values.where(F.col("_v").isNotNull())
            .select(F.explode(pairs).alias("_q"))
            .select(F.col("_q.p").alias("p"), F.col("_q.price").cast("decimal(18,2)").alias("price")))
