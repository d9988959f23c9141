"""Splitting delimited lines and validating numeric literals.

The feeds are split at every occurrence of a single-character delimiter with
no quoting, trimming or escape handling, and empty fields are kept (a
trailing delimiter gives a trailing empty field).  ``split`` takes a regular
expression, so the delimiter is always escaped.
"""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space removed around numeric fields: space, tab, CR and LF.
NUMERIC_PADDING = " \t\r\n"

# A decimal literal: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.  ASCII digits only.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A plain decimal integer: optional sign and ASCII digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"

# A negative exponent of four digits or more: with fewer than a thousand
# digits before it, the value rounds to zero at any scale.  Building such a
# decimal would take as many digits as the exponent says.
VANISHING_EXPONENT = r"[eE]-0*[1-9][0-9]{3,}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, sep: str) -> Column:
    """Every field of ``line`` split at each ``sep``; empty fields kept."""
    return F.split(col_of(line), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields NULL past the end (never raises)."""
    return F.get(fields, index)


def strip_padding(text: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs."""
    return F.trim(col_of(text), F.lit(NUMERIC_PADDING))


def is_decimal_literal(text: str | Column) -> Column:
    return col_of(text).rlike(DECIMAL_LITERAL)


def parse_decimal(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Read a decimal literal (sign, fraction and exponent allowed) as
    DECIMAL(precision, scale), rounding half away from zero.  NULL when the
    text is not a literal or the value does not fit."""
    stripped = strip_padding(text)
    type_name = f"decimal({precision},{scale})"
    vanishes = stripped.rlike(VANISHING_EXPONENT) & (F.length(stripped) < 1000)
    return F.when(is_decimal_literal(stripped),
                  F.when(vanishes, F.lit(0).cast(type_name)).otherwise(stripped.try_cast(type_name)))


def parse_double(text: str | Column) -> Column:
    """Read a finite decimal or exponent literal as the nearest double.
    NULL for anything else, including 'nan', 'inf' and empty text."""
    stripped = strip_padding(text)
    value = stripped.try_cast("double")
    return F.when(is_decimal_literal(stripped) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def parse_int(text: str | Column, type_name: str = "bigint") -> Column:
    """Read a plain decimal integer; NULL when it is not one or overflows."""
    c = col_of(text)
    return F.when(c.rlike(INTEGER_LITERAL), c.try_cast(type_name))


@F.pandas_udf(StringType())
def nfc(text: "pd.Series") -> "pd.Series":
    """Unicode NFC normalisation (Spark has no built-in for it); applied
    batch-wise through Arrow, and only to already-aggregated distinct texts."""
    import unicodedata

    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))
