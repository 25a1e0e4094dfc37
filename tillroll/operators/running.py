"""Distributed running maximum over a global order.

"The largest value among all rows with a smaller id" is a window over the
whole table; written as ``Window.orderBy(id)`` it runs in a single task. Here
ids are cut into contiguous ranges: each range computes its own running
maximum in parallel, and the maximum of all earlier ranges comes from a
per-range summary whose size is bounded by the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import work_dir

# Rows per id range when the number of ranges is chosen from the data, and the
# most ranges used (their summary is broadcast: 16 bytes per range at most).
ROWS_PER_RANGE = 250_000
MAX_RANGES = 1_000_000


def max_of_smaller_ids(df: DataFrame, id_col: str, value_col: str, out: str,
                       ranges: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows whose ``id_col`` is strictly smaller.

    ``id_col`` must be a unique integer key. Null when no smaller id exists.
    ``ranges`` defaults to one range per ``ROWS_PER_RANGE`` rows.
    """
    if ranges is None:
        ranges = min(MAX_RANGES, max(1, -(-df.count() // ROWS_PER_RANGE)))
    if ranges == 1:
        return df.withColumn(out, F.max(value_col).over(Window.orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)))
    # Range bounds come from a sample of the ids, so ranges are even whatever the ids' gaps.
    # The checkpoint fixes them: a recomputed sample could cut elsewhere.
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(ranges, id_col).withColumn("_range", F.spark_partition_id()).checkpoint()

    # At most `ranges` rows (bounded by MAX_RANGES): the running maximum of all earlier ranges.
    summary = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.broadcast(summary.select("_range", F.max("_range_max").over(earlier).alias("_before")))

    inside = Window.partitionBy("_range").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.max(value_col).over(inside))
            .join(before, "_range", "left")
            .withColumn(out, F.greatest("_inside", "_before"))
            .drop("_range", "_inside", "_before"))
