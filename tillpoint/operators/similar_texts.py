"""The texts most like a given one in wording, by the cosine of TF-IDF weights.

Frequent terms lead from nearly every text to nearly every other, so the pairs of
texts with a term in common are far more than the texts.  They are never rows of a
table: the texts are dealt out in parts, each part of the queries meets each part of
the indexed texts in one task, and only the k best of each query leave it.  No
text is left out that could be among the k best, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_root

# Texts of either kind that meet in one task, about.
PART_TEXTS = 20_000
# Similarities that differ by less may agree to 9 decimals.
TIE = 1e-9
# The length that is left of a query when half of its squared length is used up.
HALF = 0.5**0.5
PAIRS = "id string, other string, similarity double"


def _vectors(texts: DataFrame, n: int) -> DataFrame:
    """The terms of each text by number, with their weights for texts of length 1.

    ``texts`` has the columns id, indexed and terms; ``n`` texts are indexed."""
    counts = (texts.select("id", "indexed", F.explode("terms").alias("term"))
              .groupBy("id", "indexed", "term").agg(F.count(F.lit(1)).alias("tf")))
    # The checkpoint keeps the numbers as they are when a task is repeated.
    frequency = (counts.where("indexed").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                 .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    weight = F.col("tf") * F.log(F.lit(n + 1.0) / (F.col("df") + 1))
    weighted = F.sort_array(F.collect_list(F.struct("number", "w")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x["w"] * x["w"]))
    return (counts.join(frequency, "term").withColumn("w", weight).where("w > 0")
            .groupBy("id", "indexed").agg(weighted.alias("v")).withColumn("length", length)
            .select("id", "indexed", F.col("v.number").alias("terms"),
                    F.transform("v.w", lambda w: w / F.col("length")).alias("weights")))


def _dealt(texts: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
    """Each text in its own part, once for every part of the other texts."""
    return (texts.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))))


def _best(lists: list, own: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k most similar of n texts and their similarities, ties to the smaller number.

    ``lists`` has the texts with each term of a query and its weights there, rare terms
    first, and ``own`` the query's weights."""
    # What a term and all after it can add to a text, whose length is 1.
    rest = np.sqrt(np.cumsum(own[::-1] ** 2)[::-1])
    total, floor, done = np.zeros(n), 0.0, 0
    # Rare terms carry most of the weight.  Frequent ones are followed only while they
    # could lift a text without any of the others to the k best.
    while done < len(own) and rest[done] >= floor - TIE:
        holders, weights = lists[done]
        total[holders] += own[done] * weights
        done += 1
        if floor == 0.0 and done < len(own) and rest[done] < HALF:
            floor = _kth(total, k)
    left = rest[done] if done < len(own) else 0.0
    near = np.flatnonzero((total > 0) & (total + left >= max(floor, _kth(total, k)) - TIE))
    similarity = total[near]
    for (holders, weights), weight in zip(lists[done:], own[done:]):
        if len(holders):
            at = np.minimum(np.searchsorted(holders, near), len(holders) - 1)
            similarity += np.where(holders[at] == near, weight * weights[at], 0.0)
    order = np.argsort(-similarity.round(9), kind="stable")[:k]
    return near[order], similarity[order]


def _kth(total: np.ndarray, k: int) -> float:
    """The k-th greatest similarity so far, 0 if fewer texts have any."""
    some = total[total > 0]
    return np.partition(some, -k)[-k] if len(some) >= k else 0.0


def _nearest(texts: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k indexed texts most like each other one, among those of one task."""
    queries, index = texts[~texts["indexed"]], texts[texts["indexed"]].sort_values("id")
    if queries.empty or index.empty:
        return pd.DataFrame({"id": [], "other": [], "similarity": []})
    names, sizes = index["id"].to_numpy(), index["terms"].map(len)
    # The texts that hold a term stand together, in order of their names.
    terms = np.concatenate(index["terms"].to_numpy())
    order = np.argsort(terms, kind="stable")
    terms, holders = terms[order], np.repeat(np.arange(len(index)), sizes)[order]
    weights = np.concatenate(index["weights"].to_numpy())[order]
    ids, others, similarities = [], [], []
    for query, own, own_weights in zip(queries["id"], queries["terms"], queries["weights"]):
        starts, ends = np.searchsorted(terms, own), np.searchsorted(terms, own, "right")
        rare_first = np.argsort(ends - starts, kind="stable")
        lists = [(holders[a:b], weights[a:b]) for a, b in zip(starts[rare_first], ends[rare_first])]
        near, similarity = _best(lists, own_weights[rare_first], len(index), k)
        ids += [query] * len(near)
        others.append(names[near])
        similarities.append(similarity)
    return pd.DataFrame({"id": ids, "other": np.concatenate(others), "similarity": np.concatenate(similarities)})


def most_similar(texts: DataFrame, k: int = 5) -> DataFrame:
    """For each text that is not indexed, the k indexed ones most like it.

    ``texts`` has an id (unique among the indexed and among the other texts), the
    flag indexed and the array terms.  A term weighs its occurrences times
    ln((N + 1) / (df + 1)), with df of the N indexed texts holding it.  Returns id,
    rank from 1, other and similarity; only similarities over 0 count, and those
    that agree to 9 decimals are in order of their ids."""
    checkpoint_root(texts.sparkSession)
    n, others = texts.agg(F.count_if("indexed"), F.count_if(~F.col("indexed"))).first()
    vectors = _vectors(texts, n).checkpoint()
    parts, query_parts = (max(1, math.ceil(x / PART_TEXTS)) for x in (n, others))
    queries = _dealt(vectors.where("not indexed"), "query_part", query_parts, "part", parts)
    index = _dealt(vectors.where("indexed"), "part", parts, "query_part", query_parts)
    pairs = (queries.unionByName(index).groupBy("part", "query_part")
             .applyInPandas(lambda together: _nearest(together, k), PAIRS))
    order = Window.partitionBy("id").orderBy(F.desc(F.round("similarity", 9)), "other")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("id", "rank", "other", "similarity"))
