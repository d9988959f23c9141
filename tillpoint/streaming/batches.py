"""Complete windows out of arbitrary micro-batches, with versioned outputs.

A live feed's micro-batches need not line up with its 10-second arrival
windows.  ``WindowedBatches`` is a ``foreachBatch`` function that holds back
the newest window of every micro-batch (it may still be filling), adds the
held rows to the next micro-batch, and passes only complete windows to the
job's handler.  At the end of a bounded input, ``flush`` hands over the
last held window.

Everything a batch writes is a Parquet partition ``batch_id=<id>``
overwritten as a whole, and every read of
earlier state takes the newest version below the current id.  A retried
micro-batch therefore rewrites exactly its own outputs and never applies its
rows twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=<n>`` partition folders under ``path``
    (a listing, no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return ids


class BatchStore:
    """Versioned outputs and state under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    SCHEMA_FILE = "_schema.json"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a version in a folder of its own, so that an empty one exists too
        and hides the version before it."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={int(batch_id)}")
        self._keep_schema(df.sparkSession, name, df.withColumn(
            "batch_id", F.lit(int(batch_id)).cast("bigint")).schema)

    def _keep_schema(self, spark: SparkSession, name: str, schema: StructType) -> None:
        """Record the output's schema once, so an output that never received
        a row still reads back as an empty, typed table."""
        fs, path = _fs(spark, f"{self.path(name)}/{self.SCHEMA_FILE}")
        if fs.exists(path):
            return
        stream = fs.create(path, True)
        stream.write(bytearray(schema.json().encode("utf-8")))
        stream.close()

    def _schema(self, spark: SparkSession, name: str) -> StructType | None:
        fs, path = _fs(spark, f"{self.path(name)}/{self.SCHEMA_FILE}")
        if not fs.exists(path):
            return None
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        text = "".join(iter(reader.readLine, None))
        reader.close()
        return StructType.fromJson(json.loads(text))

    def latest_id(self, spark: SparkSession, name: str, before: int | None = None) -> int | None:
        ids = [i for i in _batch_ids(spark, self.path(name)) if before is None or i < before]
        return max(ids) if ids else None

    def read_version(self, spark: SparkSession, name: str, before: int | None = None):
        """Rows of the newest version below ``before`` (or None)."""
        newest = self.latest_id(spark, name, before)
        if newest is None:
            return None
        return spark.read.parquet(f"{self.path(name)}/batch_id={newest}")

    def read_all(self, spark: SparkSession, name: str, default_schema: str | None = None) -> DataFrame:
        """Every version of an output, with its ``batch_id``.  An output that
        was never written reads as empty with ``default_schema`` (plus
        ``batch_id``)."""
        if _batch_ids(spark, self.path(name)):
            return spark.read.parquet(self.path(name))
        schema = self._schema(spark, name)
        if schema is not None:
            return spark.createDataFrame([], schema)
        if default_schema is not None:
            return spark.createDataFrame([], f"{default_schema}, batch_id bigint")
        raise FileNotFoundError(f"no output named {name} under {self.root}")


Handler = Callable[[DataFrame, int, BatchStore], None]


class WindowedBatches:
    """``foreachBatch`` function handing complete windows to ``handler``."""

    PENDING = "_pending"

    def __init__(self, store: BatchStore, handler: Handler, window_col: str = "window_start",
                 schema: StructType | None = None):
        self.store = store
        self.handler = handler
        self.window_col = window_col
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = self.store.read_version(spark, self.PENDING, before=batch_id)
        rows = (batch if held is None else batch.unionByName(held)).persist()
        try:
            newest = rows.agg(F.max(self.window_col)).first()[0]
            if newest is None:
                self.store.write(rows, self.PENDING, batch_id)
                return
            self.store.write(rows.where(F.col(self.window_col) >= F.lit(newest)), self.PENDING,
                             batch_id)
            self.handler(rows.where(F.col(self.window_col) < F.lit(newest)), batch_id, self.store)
        finally:
            rows.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: the held window is complete.  If no micro-batch ever
        ran, the handler gets one empty batch so its outputs exist (empty)."""
        last = self.store.latest_id(spark, self.PENDING)
        if last is None:
            if self.schema is not None:
                self.handler(spark.createDataFrame([], self.schema), 0, self.store)
            return
        held = self.store.read_version(spark, self.PENDING, before=last + 1)
        self.handler(held, last + 1, self.store)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes every file available now, wait for it,
    and return it (progress, last batch id)."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
