"""Building sorted, joined value lists per key without a single hot task.

``key -> 'v1:v2:...'`` with the values sorted is a classic key-to-list job. The
straightforward ``groupBy(key).agg(collect_list)`` sends every value of a key to
one task, which breaks when one key holds a large share of all rows.

Here values are first grouped by ``(key, bucket)`` where the bucket is a
monotone function of the sort order (a text prefix, or an integer range).
Sorting each bucket and concatenating the buckets in bucket order gives
exactly the fully sorted list. The heavy sorting and joining is spread over
many tasks; the last step only concatenates pre-joined pieces, whose number is
bounded by the number of buckets of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_prefix(col: str, chars: int) -> Column:
    """Bucket for text sorted by code point: its first ``chars`` characters."""
    return F.substring(F.col(col), 1, chars)


def number_range(col: str, width: int) -> Column:
    """Bucket for integers sorted numerically: the range of ``width`` values they fall in."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def sorted_joined(pairs: DataFrame, key: str, value: str, sep: str, out: str,
                  order: str | None = None, bucket: Column | None = None) -> DataFrame:
    """One row per ``key``: its ``value`` s (repeats kept) joined by ``sep``.

    Values are sorted by ``order`` (default: the value itself, as text);
    ``bucket`` must never decrease as ``order`` increases.
    """
    order = order or value
    bucket = bucket if bucket is not None else text_prefix(value, 3)
    pieces = (pairs.groupBy(F.col(key), bucket.alias("_bucket"))
              .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v"))))
                   .alias("_sorted"))
              .select(key, "_bucket",
                      F.array_join(F.transform("_sorted", lambda s: s["_v"]), sep).alias("_piece")))
    return (pieces.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("_bucket", "_piece"))).alias("_pieces"))
            .select(key, F.array_join(F.transform("_pieces", lambda p: p["_piece"]), sep).alias(out)))
