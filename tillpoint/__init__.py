"""tillpoint: purchase-feed analytics and online linear regression on Spark.

Jobs are plain functions that take and return DataFrames, so the same code
serves a whole table and a single micro-batch of a stream:

* ``sources``   - reading feed tables and text-line tables, and replaying a
  table as a file stream in arrival order.
* ``functions`` - column expressions shared by the jobs (field splitting,
  literal validation, vector arithmetic, hash-based random draws).
* ``operators`` - DataFrame -> DataFrame building blocks (ingest, reports,
  rankings, sketches, regression, text and catalog parsing).
* ``streaming`` - Structured Streaming jobs: per-window reports, running
  per-user state, and online training with versioned weights.
* ``plans``     - end-to-end jobs bound to table locations: each takes a
  SparkSession and a data folder and returns the result DataFrame.
"""

__all__ = ["session"]
