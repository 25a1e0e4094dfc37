"""Different devices per model over several days, from one small stored summary per day and model.

A summary is a HyperLogLog sketch. Adding a device twice does not change it, and
sketches of several days merge into one for all of them. So new lines only add a
piece to the summaries of their own days, however late they come; lines read before
are not read again, and adding the same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARIES = "model string, devices binary, day date"
# A sketch has 2 ** PRECISION places: counts are off by 0.4% as a rule, and small ones are nearly exact.
PRECISION = 16


def add_to_summaries(typed: DataFrame, folder: str) -> None:
    """Add parsed log lines to the summaries in ``folder``, each to that of its own day."""
    (typed.groupBy(F.to_date("logged_at").alias("day"), "model").agg(F.hll_sketch_agg("device_id", PRECISION).alias("devices"))
     .repartition("day").write.mode("append").partitionBy("day").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pieces of all summaries: model, devices and day."""
    return spark.read.schema(SUMMARIES).parquet(folder)


def rolling_device_reach(summaries: DataFrame) -> DataFrame:
    """Devices active on each day, and in the 7 and 28 days that end with it: day, model, devices_1, devices_7, devices_28.

    There is a row for every day up to the latest one on which the model has a line
    among the last 28 days. Four weeks are put together from four results for one
    week, so a summary is copied 11 times and not 28.
    """
    latest = summaries.agg(F.max("day")).first()[0]

    def later(df: DataFrame, *days: int) -> DataFrame:
        """``df`` repeated so many days later each; ``ago`` says how many."""
        return (df.withColumn("ago", F.explode(F.array(*map(F.lit, days)))).withColumn("day", F.date_add("day", F.col("ago")))
                .where(F.col("day") <= F.lit(latest)))

    merged = lambda c: F.hll_union_agg(c)
    count = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0).cast("long"))
    today = F.when(F.col("ago") == 0, F.col("devices"))
    weeks = later(summaries, *range(7)).groupBy("day", "model").agg(merged(today).alias("one"), merged("devices").alias("devices"))
    return (later(weeks, 0, 7, 14, 21).groupBy("day", "model")
            .agg(merged(F.when(F.col("ago") == 0, F.col("one"))).alias("one"), merged(today).alias("week"), merged("devices").alias("month"))
            .select("day", "model", count("one").alias("devices_1"), count("week").alias("devices_7"), count("month").alias("devices_28")))
