"""Shared helpers for building column expressions."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def filled(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return functools.reduce(
        operator.and_, (F.col(column).isNotNull() for column in columns)
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into a row count and an order-independent 128-bit hash.

    This allows sets to be compared for equality without collecting their elements.
    """
    return F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit("high"), *columns)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit("low"), *columns)).alias("low"),
    )
