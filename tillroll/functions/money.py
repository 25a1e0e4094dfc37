"""Exact money arithmetic.

Money is stored as ``double``. Summing doubles makes the total depend on the
summation order, so a total near a threshold (or a ``.xx5`` before rounding)
could flip between runs. Values are therefore converted to a wide decimal
(their shortest decimal text, as stored), summed and averaged exactly, rounded
half up, and only then turned back into ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# 18 integer digits per value, 10 decimals; sums widen to decimal(38, 10).
EXACT = DecimalType(28, 10)


def exact(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def exact_sum(col: str | Column) -> Column:
    """Exact sum of the non-null values (null when there are none)."""
    return F.sum(exact(col))


def exact_avg(col: str | Column) -> Column:
    """Exact mean of the non-null values (null when there are none)."""
    return F.avg(exact(col))


def cents(value: Column, digits: int = 2) -> Column:
    """Round half up to ``digits`` decimals and return a double."""
    return F.round(value.cast(DecimalType(38, 10)), digits).cast("double")
