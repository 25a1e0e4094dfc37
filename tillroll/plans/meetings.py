"""Devices that were near each other at about the same time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import millis_of
from tillroll.operators import bounded_broadcast
from tillroll.session import work_dir

# Positions are compared as whole numbers of this fraction of a degree, so 34.3 - 34.2 is exactly 0.1.
PER_DEGREE = 10 ** 10
CELL = ["_x", "_y", "_t"]


def device_meetings(typed: DataFrame, distance: float = 0.1, minutes: int = 60, cell_lines: int = 20_000) -> DataFrame:
    """Pairs of devices that met, how often, and when first.

    Two log lines of different devices are a meeting if latitude and longitude
    differ by at most ``distance`` degrees each and the times by at most
    ``minutes``. One row per pair: device_a (the smaller id), device_b, meetings
    (pairs of lines, repeated lines included) and first_at (the earliest moment at
    which both lines of a meeting had been logged).

    Space and time are cut into cells as wide as these limits. All lines within one
    cell meet, so counts per device are enough there. Lines of neighbouring cells are
    compared one by one; a cell with more than ``cell_lines`` of them is compared in
    several parts.
    """
    work_dir(typed.sparkSession)
    step, span = round(distance * PER_DEGREE), minutes * 60_000
    units = lambda c: F.round(F.col(c) * PER_DEGREE).try_cast("long")
    lines = (typed.groupBy("device_id", "logged_at", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
             .select("device_id", "logged_at", "n", units("latitude").alias("x"), units("longitude").alias("y"), millis_of(F.col("logged_at")).alias("t"))
             .select("*", *(F.floor(F.col(c) / w).alias(f"_{c}") for c, w in (("x", step), ("y", step), ("t", span)))).checkpoint())

    def pairs(a: DataFrame, b: DataFrame, on: list[str], met) -> DataFrame:
        first, second = (F.struct(*(c for c in df.columns if c not in on)).alias(side) for df, side in ((a, "a"), (b, "b")))
        return a.select(*on, first).join(b.select(*on, second), on).where(met).select(
            F.least("a.device_id", "b.device_id").alias("device_a"), F.greatest("a.device_id", "b.device_id").alias("device_b"),
            (F.col("a.n") * F.col("b.n")).alias("n"), F.greatest("a.logged_at", "b.logged_at").alias("at"))

    present = lines.groupBy(*CELL, "device_id").agg(F.sum("n").alias("n"), F.min("logged_at").alias("logged_at"))
    inside = pairs(present, present, CELL, F.expr("a.device_id < b.device_id"))

    # Of two neighbouring cells, the lines of the greater one are copied to the smaller.
    ahead = [o for o in product((-1, 0, 1), repeat=3) if o > (0, 0, 0)]
    copies = lines.withColumn("_to", F.explode(F.array(*(F.struct(*(F.lit(d).alias(c) for c, d in zip(CELL, o))) for o in ahead)))).select(
        "device_id", "logged_at", "n", "x", "y", "t", *((F.col(c) - F.col("_to")[c]).alias(c) for c in CELL))
    crowded = bounded_broadcast(lines.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / cell_lines).cast("int").alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = lines.join(crowded, CELL, "left").withColumn("_part", F.pmod(F.xxhash64("device_id", "t", "x", "y"), parts).cast("int")).drop("_parts")
    copies = copies.join(crowded, CELL, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    across = pairs(dealt, copies, [*CELL, "_part"], F.expr(
        f"a.device_id <> b.device_id and abs(a.x - b.x) <= {step} and abs(a.y - b.y) <= {step} and abs(a.t - b.t) <= {span}"))
    return inside.unionByName(across).groupBy("device_a", "device_b").agg(F.sum("n").alias("meetings"), F.min("at").alias("first_at"))
