"""Reproducible random draws from MD5 hashes of text keys.

``u(k)`` is the first 8 hex digits of MD5(k) read as an unsigned 32-bit
integer, plus 0.5, over 2^32: a uniform draw in (0, 1).  A standard normal
draw uses Box-Muller on two uniforms with suffixed keys:
``N(k) = sqrt(-2 ln u(k + ':a')) * cos(2 pi u(k + ':b'))``.  A value depends
only on its key, so a generated table is the same on any cluster and under
any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(key: Column) -> Column:
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def normal(key: Column) -> Column:
    a = uniform(F.concat(key, F.lit(":a")))
    b = uniform(F.concat(key, F.lit(":b")))
    return F.sqrt(F.lit(-2.0) * F.log(a)) * F.cos(F.lit(2.0 * math.pi) * b)
