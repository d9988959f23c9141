"""Least-squares linear regression by gradient steps, on tables and streams.

Points are rows with ``label DOUBLE`` and ``features ARRAY<DOUBLE>``.  A
step over a batch of n points moves the weights by

    w <- w - (eta / n) * sum (w.x - y) x  =  w - (eta / n) (G w - h)

with G = sum x x^T and h = sum y x: no intercept, regularization or scaling.

Full-batch descent gathers (n, G, h) in one distributed pass and iterates on
the d x d statistics, so T iterations cost one scan instead of T.

Online training takes one step per arrival window, in time order.  Each
window's step is an affine map w -> M w + c h with M = I - c G, c = eta / n,
and affine maps compose associatively, so the recurrence is a parallel
prefix scan: windows are grouped into time chunks, each chunk's composite
map is built where its statistics live, chunk maps are composed per group
of chunks, the few group maps are chained on the driver (d x d each, one per
group), and every chunk then replays its own windows from its incoming
weights.  No stage holds more than one chunk's window statistics.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.text import parse_double, split_fields
from tillpoint.functions.vectors import dot, literal_vector

FEATURES = 100
STEP_SIZE = 0.01

WRONG_FIELD_COUNT = "wrong_field_count"
NOT_NUMERIC = "not_numeric"


# -- ingest -----------------------------------------------------------------

def parse_point_lines(feed: DataFrame, dim: int = FEATURES, line_col: str = "line") -> DataFrame:
    """Add ``label``, ``features`` and ``reason`` (NULL when valid).  A valid
    line has exactly 1 + dim comma-separated finite numeric literals."""
    values = F.transform(split_fields(line_col, ","), parse_double)
    return (feed.withColumn("_v", values)
            .withColumn("reason",
                        F.when(F.size("_v") != dim + 1, F.lit(WRONG_FIELD_COUNT))
                        .when(~F.forall("_v", lambda x: x.isNotNull()), F.lit(NOT_NUMERIC)))
            .withColumn("label", F.when(F.col("reason").isNull(), F.get(F.col("_v"), 0)))
            .withColumn("features", F.when(F.col("reason").isNull(), F.slice("_v", 2, dim)))
            .drop("_v"))


def classified_points(feed: DataFrame, dim: int = FEATURES) -> DataFrame:
    return parse_point_lines(feed.dropDuplicates(["msg_id", "line"]), dim)


def points(feed: DataFrame, dim: int = FEATURES) -> DataFrame:
    """One row per valid delivery: msg_id, received_at, label, features."""
    return (classified_points(feed, dim).where(F.col("reason").isNull())
            .select("msg_id", "received_at", "label", "features"))


def point_quarantine(feed: DataFrame, dim: int = FEATURES) -> DataFrame:
    return (classified_points(feed, dim).where(F.col("reason").isNotNull())
            .select("msg_id", "received_at", "line", "reason"))


def to_text_lines(points_df: DataFrame) -> DataFrame:
    """``label,x1,...,xd`` lines.  Doubles print with enough digits to read
    back as the same double."""
    return points_df.select(F.concat_ws(",", F.col("label").cast("string"),
                                        F.col("features").cast("array<string>")).alias("value"))


# -- scoring and single steps -------------------------------------------------

def predict(points_df: DataFrame, weights, keep=("msg_id",)) -> DataFrame:
    """prediction = w . x for a fixed model of d weights (a d-element literal)."""
    return points_df.select(*keep, dot(literal_vector(weights), F.col("features")).alias("prediction"))


def positions(spark: SparkSession, values) -> DataFrame:
    """(pos, weight) rows for a weight vector."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "pos int, weight double")


def gradient_step(points_df: DataFrame, weights=None, step: float = STEP_SIZE,
                  dim: int = FEATURES) -> DataFrame:
    """One step from ``weights`` (zeros by default) over all points as one
    batch.  The mean gradient is a single JVM aggregate of d-vectors; only
    d doubles reach the driver.  With no points the weights are unchanged."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    w = np.zeros(dim) if weights is None else np.asarray(weights, dtype=float)
    residual = dot(literal_vector(w), F.col("features")) - F.col("label")
    grad = F.transform("features", lambda x: x * residual)
    mean = (points_df.select(array_to_vector(grad).alias("_g"))
            .agg(vector_to_array(Summarizer.mean(F.col("_g"))).alias("_m")).first())
    g = np.zeros(dim) if mean is None or mean["_m"] is None else np.asarray(mean["_m"])
    return positions(points_df.sparkSession, w - step * g)


# -- sufficient statistics -----------------------------------------------------

STATS_SCHEMA = "_key bigint, n bigint, g array<double>, h array<double>"
# Keys whose statistics leave a task at once; each has a d x d matrix.
STATS_ROWS = 32


def _partial_stats(batches):
    for pdf in batches:
        if pdf.empty:
            continue
        X = np.vstack(pdf["features"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy(dtype=float)
        found = list(pdf.groupby("_key").indices.items())
        for start in range(0, len(found), STATS_ROWS):
            keys, ns, gs, hs = [], [], [], []
            for key, idx in found[start:start + STATS_ROWS]:
                xk = X[idx]
                keys.append(int(key))
                ns.append(len(idx))
                gs.append((xk.T @ xk).ravel())
                hs.append(xk.T @ y[idx])
            yield pd.DataFrame({"_key": keys, "n": ns, "g": gs, "h": hs})


def sufficient_stats(points_df: DataFrame, key: Column, gather: bool = False) -> DataFrame:
    """Per key: n, G = sum x x^T (row-major d*d) and h = sum y x.

    Each Arrow batch contributes one partial per key (BLAS products in
    numpy); partials are summed by a JVM vector aggregate after a shuffle on
    the key, so a hot key costs one partial per batch, not one row per point.
    With many keys a partial outweighs its points; ``gather`` then brings the
    points of a key together first, which leaves about one partial per key."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    keyed = points_df.select(key.cast("bigint").alias("_key"), "label", "features")
    if gather:
        keyed = keyed.repartition("_key").sortWithinPartitions("_key")
    partial = keyed.mapInPandas(_partial_stats, STATS_SCHEMA)
    return (partial.groupBy("_key")
            .agg(F.sum("n").alias("n"),
                 vector_to_array(Summarizer.sum(array_to_vector("g"))).alias("g"),
                 vector_to_array(Summarizer.sum(array_to_vector("h"))).alias("h")))


def gradient_descent(points_df: DataFrame, iterations: int = 100, step: float = STEP_SIZE,
                     dim: int = FEATURES) -> DataFrame:
    """Full-batch descent with step eta / sqrt(t) at iteration t, from zero
    weights.  One scan gathers (n, G, h); the iterations run on d x d."""
    row = sufficient_stats(points_df, F.lit(0)).first()
    w = np.zeros(dim)
    if row is not None and row["n"]:
        n = float(row["n"])
        G = np.asarray(row["g"]).reshape(dim, dim)
        h = np.asarray(row["h"])
        for t in range(1, iterations + 1):
            w = w - (step / math.sqrt(t)) * (G @ w - h) / n
    return positions(points_df.sparkSession, w)


# -- online training: prefix scan over window steps -----------------------------

def _step_matrices(row, dim, step):
    c = step / float(row["n"])
    G = np.asarray(row["g"], dtype=float).reshape(dim, dim)
    return c, G, np.asarray(row["h"], dtype=float)


def _compose_steps(dim: int, step: float):
    """Composite affine map of one chunk's windows, in key order."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key")
        A, b = np.eye(dim), np.zeros(dim)
        for _, row in pdf.iterrows():
            c, G, h = _step_matrices(row, dim, step)
            A = A - c * (G @ A)
            b = b - c * (G @ b) + c * h
        return pd.DataFrame({"_chunk": [int(pdf["_chunk"].iloc[0])],
                             "_group": [int(pdf["_group"].iloc[0])],
                             "_first": [int(pdf["_key"].iloc[0])],
                             "a": [A.ravel()], "b": [b]})

    return fn


def _compose_maps(dim: int):
    """Composite of a group's chunk maps, in order."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_first")
        A, b = np.eye(dim), np.zeros(dim)
        for _, row in pdf.iterrows():
            Ai = np.asarray(row["a"]).reshape(dim, dim)
            A, b = Ai @ A, Ai @ b + np.asarray(row["b"])
        return pd.DataFrame({"_group": [int(pdf["_group"].iloc[0])],
                             "_first": [int(pdf["_first"].iloc[0])],
                             "a": [A.ravel()], "b": [b]})

    return fn


def _chunk_inputs(dim: int, group_inputs: dict):
    """Weights entering each chunk of a group, from the group's input."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_first")
        w = np.asarray(group_inputs[int(pdf["_group"].iloc[0])])
        chunks, inputs = [], []
        for _, row in pdf.iterrows():
            chunks.append(int(row["_chunk"]))
            inputs.append(w.copy())
            w = np.asarray(row["a"]).reshape(dim, dim) @ w + np.asarray(row["b"])
        return pd.DataFrame({"_chunk": chunks, "w_in": inputs})

    return fn


def _replay_chunk(dim: int, step: float):
    """Weights before and after each window of one chunk."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key")
        w = np.asarray(pdf["w_in"].iloc[0], dtype=float)
        keys, ns, before, after = [], [], [], []
        for _, row in pdf.iterrows():
            c, G, h = _step_matrices(row, dim, step)
            keys.append(int(row["_key"]))
            ns.append(int(row["n"]))
            before.append(w.copy())
            w = w - c * (G @ w - h)
            after.append(w.copy())
        return pd.DataFrame({"_key": keys, "n": ns, "w_before": before, "w_after": after})

    return fn


def online_weights(stats: DataFrame, chunk: Column, group: Column, dim: int = FEATURES,
                   step: float = STEP_SIZE, initial=None) -> DataFrame:
    """Weights before and after every keyed step, taken in ``_key`` order.

    ``stats`` holds one row per step (``_key``, n, g, h).  ``chunk`` and
    ``group`` map ``_key`` to coarser, order-preserving buckets (a chunk
    inside one group).  Returns _key, n, w_before, w_after."""
    spark = stats.sparkSession
    from tillpoint.session import checkpoint_root

    checkpoint_root(spark)
    keyed = (stats.withColumn("_chunk", chunk.cast("bigint"))
             .withColumn("_group", group.cast("bigint")).checkpoint())
    chunk_maps = (keyed.groupBy("_chunk").applyInPandas(
        _compose_steps(dim, step),
        "_chunk bigint, _group bigint, _first bigint, a array<double>, b array<double>")
        .checkpoint())
    group_maps = chunk_maps.groupBy("_group").applyInPandas(
        _compose_maps(dim), "_group bigint, _first bigint, a array<double>, b array<double>")
    # one d x d map per group reaches the driver; groups are few and bounded by the time span
    w = np.zeros(dim) if initial is None else np.asarray(initial, dtype=float)
    group_inputs = {}
    for row in group_maps.orderBy("_first").toLocalIterator():
        group_inputs[int(row["_group"])] = w.tolist()
        w = np.asarray(row["a"]).reshape(dim, dim) @ w + np.asarray(row["b"])
    chunk_inputs = chunk_maps.groupBy("_group").applyInPandas(
        _chunk_inputs(dim, group_inputs), "_chunk bigint, w_in array<double>")
    return (keyed.join(chunk_inputs, "_chunk")
            .groupBy("_chunk").applyInPandas(
                _replay_chunk(dim, step),
                "_key bigint, n bigint, w_before array<double>, w_after array<double>"))


def window_key(ts: Column) -> Column:
    return F.unix_micros(ts)


# A task holds the d x d statistics of one chunk's windows, 60 at most, or the maps of one group's chunks.
CHUNK_MICROS = 600_000_000
GROUP_MICROS = 72 * CHUNK_MICROS


def online_window_weights(points_df: DataFrame, window_col: str = "window_start",
                          dim: int = FEATURES, step: float = STEP_SIZE, initial=None) -> DataFrame:
    """One step per arrival window: window_start, n_points, w_before, w_after.
    Chunks are ten minutes of arrival time, groups half days."""
    stats = sufficient_stats(points_df, window_key(F.col(window_col)), gather=True)
    key = F.col("_key")
    out = online_weights(stats, F.floor(key / CHUNK_MICROS), F.floor(key / GROUP_MICROS),
                         dim, step, initial)
    return out.select(F.timestamp_micros("_key").alias(window_col), F.col("n").alias("n_points"),
                      "w_before", "w_after")
