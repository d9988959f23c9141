"""Synthetic linear-regression data with the shape of the point feed.

Feature j of row r is N(seed:x:r:j); the true weight j is N(seed:w:j) and
the intercept N(seed:b) (see ``functions.synthetic``).  The label is the
exact linear function sum_j w_j x_j + b, with no per-row noise.  Rows come
from ``spark.range`` and every value from a hash of its key, so generation
runs on the executors and gives the same table on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.synthetic import normal
from tillpoint.functions.vectors import dot, literal_vector


def _key(*parts) -> F.Column:
    return F.concat(*[p if isinstance(p, F.Column) else F.lit(str(p)) for p in parts])


def true_weights(spark: SparkSession, dim: int = 100, seed: int = 42) -> list[float]:
    """The d true weights (d doubles, computed by the same expression)."""
    rows = (spark.range(dim)
            .select("id", normal(_key(seed, ":w:", F.col("id").cast("string"))).alias("w"))
            .orderBy("id").collect())
    return [r["w"] for r in rows]


def intercept(spark: SparkSession, seed: int = 42) -> float:
    return spark.range(1).select(normal(_key(seed, ":b")).alias("b")).first()["b"]


ROWS_PER_TASK = 200_000


def regression_table(spark: SparkSession, rows: int, dim: int = 100, seed: int = 42) -> DataFrame:
    """row_id, label, features for row ids 0 .. rows - 1, generated in tasks
    of about ``ROWS_PER_TASK`` rows."""
    w = true_weights(spark, dim, seed)
    b = intercept(spark, seed)
    rid = F.col("id").cast("string")
    features = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                           lambda j: normal(_key(seed, ":x:", rid, ":", j.cast("string"))))
    tasks = max(1, -(-rows // ROWS_PER_TASK))
    return (spark.range(0, rows, 1, tasks)
            .select(F.col("id").alias("row_id"), features.alias("features"))
            .select("row_id", (dot(literal_vector(w), F.col("features")) + F.lit(b)).alias("label"),
                    "features"))
