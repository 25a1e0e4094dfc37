"""Small DataFrame operators shared by many jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, BinaryType

# Largest table a job broadcasts after measuring it (bytes of column data).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def one_row_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse re-delivered copies: rows that share ``key`` are identical, keep one.

    Because copies are whole-row identical, removing duplicate rows (of the
    columns the caller kept, which include ``key``) keeps exactly one row per
    key. Spark plans this as a hash aggregate on all columns with a map-side
    partial step; ``dropDuplicates(key)`` would instead need a sort-based
    aggregate whenever a kept column is a string.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in {df.columns}")
    return df.distinct()


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper bound of the data bytes of ``df``, from one aggregate pass."""
    width = []
    fixed = 0
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            width.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif isinstance(field.dataType, NumericType):
            fixed += 8
        else:
            width.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0)))
    row_bytes = F.lit(fixed + 16)
    for w in width:
        row_bytes = row_bytes + w
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return int(row["n"] or 0), int(row["b"] or 0)


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only if it measures under ``max_bytes``; otherwise leave the choice to Spark.

    The measurement is an exact aggregate over the (small) side, so the hint
    is never given to a table that has grown past the bound; past it the join
    falls back to a shuffle join, which adaptive execution can still re-plan.
    """
    _, size = measured_bytes(df)
    return F.broadcast(df) if size <= max_bytes else df


def top_n(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in the given order (a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, numbered 1..n in ``rank_col``.

    ``row_number`` with a ``<= n`` filter lets Spark insert a per-task group
    limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
