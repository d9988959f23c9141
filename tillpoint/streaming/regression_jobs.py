"""Online linear regression on the point stream.

One ``foreachBatch`` call scores and trains together, so their order is
fixed: it reads the newest stored model version below its batch id, runs
one gradient step per complete arrival window (the prefix scan of
``operators.regression``), writes per-window weights and per-point
predictions under its batch id, and stores the resulting model as version
<batch id>.  A retried batch rewrites its own version from the same
starting model, so no step is applied twice; a restarted query resumes from
the newest version.  Only the d weights of a model reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.timing import window_start
from tillpoint.functions.vectors import dot
from tillpoint.operators import regression as reg
from tillpoint.streaming.batches import BatchStore, WindowedBatches


def parse_point_stream(stream: DataFrame, dim: int = reg.FEATURES) -> DataFrame:
    return (reg.parse_point_lines(stream, dim)
            .withColumn("window_start", window_start("received_at", 10)))


def _model(store: BatchStore, spark, batch_id: int):
    prior = store.read_version(spark, "model", before=batch_id)
    if prior is None:
        return None
    row = prior.first()
    return None if row is None else row["weights"]


def online_training_handler(dim: int = reg.FEATURES, step: float = reg.STEP_SIZE,
                            outputs=("weights", "predictions")):
    def handle(rows: DataFrame, batch_id: int, store: BatchStore) -> None:
        spark = rows.sparkSession
        pts = (rows.dropDuplicates(["msg_id"]).where(F.col("reason").isNull())
               .select("msg_id", "window_start", "label", "features")).persist()
        try:
            initial = _model(store, spark, batch_id)
            steps = reg.online_window_weights(pts, "window_start", dim, step, initial).persist()
            if "weights" in outputs:
                store.write(steps, "window_weights", batch_id)
            if "predictions" in outputs:
                scored = (pts.join(steps.select("window_start", "w_before", "w_after"), "window_start")
                          .select("msg_id", "window_start", "label",
                                  dot(F.col("w_before"), F.col("features")).alias("prediction"),
                                  dot(F.col("w_after"), F.col("features")).alias("prediction_after")))
                store.write(scored, "predictions", batch_id)
            last = steps.orderBy(F.col("window_start").desc()).limit(1).first()
            weights = last["w_after"] if last is not None else initial
            if weights is not None:
                model = spark.createDataFrame([(list(map(float, weights)),)], "weights array<double>")
                store.write(model, "model", batch_id)
            steps.unpersist()
        finally:
            pts.unpersist()
    return handle


def online_training_query(stream: DataFrame, store: BatchStore, dim: int = reg.FEATURES):
    parsed = parse_point_stream(stream, dim)
    sink = WindowedBatches(store, online_training_handler(dim), schema=parsed.schema)
    return parsed.writeStream.foreachBatch(sink), sink


def batch_sizes_handler(rows: DataFrame, batch_id: int, store: BatchStore) -> None:
    ok = F.col("reason").isNull()
    sizes = (rows.dropDuplicates(["msg_id"]).groupBy("window_start")
             .agg(F.count(F.when(ok, 1)).alias("points"), F.count(F.when(~ok, 1)).alias("malformed")))
    store.write(sizes, "batch_sizes", batch_id)


def batch_sizes_query(stream: DataFrame, store: BatchStore, dim: int = reg.FEATURES):
    parsed = parse_point_stream(stream, dim)
    sink = WindowedBatches(store, batch_sizes_handler, schema=parsed.schema)
    return parsed.writeStream.foreachBatch(sink), sink


def ingest_handler(rows: DataFrame, batch_id: int, store: BatchStore) -> None:
    """Typed points and quarantined lines of complete windows, once per message."""
    d = rows.dropDuplicates(["msg_id", "line"]).persist()
    try:
        store.write(d.where(F.col("reason").isNull())
                    .select("msg_id", "received_at", "label", "features"), "points", batch_id)
        store.write(d.where(F.col("reason").isNotNull())
                    .select("msg_id", "received_at", "line", "reason"), "quarantine", batch_id)
    finally:
        d.unpersist()


def ingest_query(stream: DataFrame, store: BatchStore, dim: int = reg.FEATURES):
    parsed = parse_point_stream(stream, dim)
    sink = WindowedBatches(store, ingest_handler, schema=parsed.schema)
    return parsed.writeStream.foreachBatch(sink), sink
