"""Dense-vector arithmetic on ARRAY<DOUBLE> columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products; NULL if the lengths differ."""
    return F.when(F.size(a) == F.size(b),
                  F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                              lambda acc, x: acc + x))


def literal_vector(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])
