"""Hard negatives: vectors of another label that lie nearly as close to an
anchor as those of its own label.

The candidates are kept as blocks, each with a cover tree of its own.  Anchors
are taken in groups of bounded size that every task gets.  A task goes through
its trees and keeps the best of each anchor, so what is shuffled does not depend
on how many candidates it has seen.  A first search of every tenth tree tells
how good the best ones must be at least; all others then look, and answer, only
for better ones.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.cover_tree import Best, CoverTree, Queries
from tillpoint.llm.rows import materialise

# Vectors in one tree, and components of the anchors that are searched at once.
TREE_ROWS = 4096
ANCHOR_VALUES = 2_000_000
FIRST_SEARCH = 10

FOUND = "query long, found_id long, score double"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score double, negative_score double")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one width, with zeros after the shorter ones."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _trees(width: int):
    """Turns vectors into blocks with a tree each."""

    def grow(part: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(part, ignore_index=True)
        tree = CoverTree(rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64),
                         _matrix(rows["vector"], width))
        return pd.DataFrame({"first_id": [tree.ids[0]], "tree": [pickle.dumps(tree)]})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                piece = batch.iloc[start:start + TREE_ROWS]
                if size + len(piece) > TREE_ROWS:
                    yield grow(held)
                    held, size = [], 0
                held.append(piece)
                size += len(piece)
        if size:
            yield grow(held)

    return build


def _best(trees: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best of some trees for each query: query, found_id, score and rank."""
    shared = trees.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(shared.value, k)
        for batch in batches:
            for tree in batch["tree"]:
                pickle.loads(tree).search(best)
        yield pd.DataFrame(dict(zip(("query", "found_id", "score"), best.found())))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    return (trees.select("tree").mapInPandas(search, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _search(trees: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best of all trees for each query, found with a head start."""
    some = trees.where(F.pmod(F.xxhash64("first_id"), F.lit(FIRST_SEARCH)) == 0)
    last = _best(some, queries, k).where(F.col("rank") == k).select("query", "score").toPandas()
    low = queries.low.copy()
    low[last["query"]] = np.maximum(low[last["query"]], last["score"])
    return _best(trees, replace(queries, low=low), k)


def _usable(rows: DataFrame) -> Column:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite


def _mine(trees: DataFrame, anchors: pd.DataFrame, width: int, positives: int, negatives: int,
          low_percent: float, high_percent: float) -> DataFrame:
    """The negatives of one group of anchors."""
    vectors = _matrix(anchors["vector"], width)
    ids, labels = anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    every, unbounded = np.arange(len(ids)), np.full(len(ids), np.inf)
    near = _search(trees, Queries(vectors, every, ids, labels, -unbounded, unbounded, True),
                   positives).toPandas()
    anchor, score = near["query"].to_numpy(np.int64), near["score"].to_numpy(float)
    # Whole scores times whole percents, divided last, compare exactly.
    asked = Queries(vectors, anchor, ids[anchor], labels[anchor], low_percent * score / 100,
                    high_percent * score / 100, False)
    pairs = trees.sparkSession.createDataFrame(pd.DataFrame({
        "query": np.arange(len(near)), "anchor_id": ids[anchor], "positive_id": near["found_id"],
        "positive_score": score}), "query long, anchor_id long, positive_id long, positive_score double")
    # The pairs of a group are few: its anchors times their positives.
    return _search(trees, asked, negatives).join(F.broadcast(pairs), "query").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 10, low_percent: float = 30, high_percent: float = 90) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    A score is an inner product with the anchor.  An anchor's positives are the
    rows of its label with the greatest scores.  The negatives of a positive are
    the rows of other labels with the greatest scores among those from
    ``low_percent`` to ``high_percent`` of the positive's score; ``rank`` counts
    them from 1.  Of equal scores the smaller id comes first.

    Ids and labels are whole numbers.  Rows with a null id, label, vector or
    component, or one that is not finite, take no part.  Shorter vectors count as
    if zeros followed.  Rows that share an id with the anchor are never found for
    it; an anchor given several times counts once.  Scores of whole components are
    exact below 2**53.
    """
    table = rows.select(rows[id_col].cast("long").alias("id"), rows[label_col].cast("long").alias("label"),
                        rows[vector_col].cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    usable = table.where(_usable(table))
    width, n = usable.agg(F.max(F.size("vector")), F.count(F.when(F.col("anchor"), 1))).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    trees = materialise(spark, usable.select("id", "label", "vector").mapInPandas(
        _trees(width), "first_id long, tree binary"), "trees")
    groups = -(-n * max(1, width) // ANCHOR_VALUES)
    parts = []
    for group in range(groups):
        own = (usable.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(groups)) == group))
               .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
        found = _mine(trees, own.toPandas(), width, positives, negatives, low_percent, high_percent)
        parts.append(materialise(spark, found, "negatives"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
