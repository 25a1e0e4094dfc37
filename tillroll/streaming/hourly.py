"""Streaming line and device counts per brand and hour of log time.

No state is kept between batches. Each micro-batch writes its line counts per
hour, brand and device to ``batch=<id>``, replacing only that folder, and
:func:`read_hourly_brand_counts` adds them up. So a line counts in its own hour
however late it arrives, distinct devices are exact, and a batch replayed after
a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tillroll.functions.devicelog import NOT_FOUND, logged_at_of, model_code, with_fields
from tillroll.plans.devices import brand_table
from tillroll.sinks.files import write_files

# What a batch leaves behind: one row per hour, brand and device it saw.
PARTIAL = StructType([
    StructField("window_start", TimestampNTZType(), True),
    StructField("brand", StringType(), True),
    StructField("device_id", StringType(), True),
    StructField("lines", LongType(), True),
])


def hourly_brand_rows(lines: DataFrame, model_brands: DataFrame) -> DataFrame:
    """Well-formed lines with a valid log time, as ``(logged_at, device_id, brand)``."""
    parsed = with_fields(lines)
    rows = (parsed.where(F.size("_fields") >= 3)
            .select(logged_at_of(F.get("_fields", 0)).alias("logged_at"),
                    F.get("_fields", 2).alias("device_id"),
                    model_code(F.get("_fields", 1)).alias("model_code"))
            .where(F.col("logged_at").isNotNull()))
    return (rows.join(brand_table(model_brands), "model_code", "left")
            .select("logged_at", "device_id", F.coalesce("brand", F.lit(NOT_FOUND)).alias("brand")))


def start_device_brand_hourly(spark: SparkSession, source_dir: str, model_brands: DataFrame,
                              result_dir: str, checkpoint_dir: str, available_now: bool = False,
                              interval: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (hourly_brand_rows(batch, model_brands)
                  .groupBy(F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("window_start"), "brand", "device_id")
                  .agg(F.count(F.lit(1)).alias("lines")))
        write_files(counts, f"{result_dir}/batch={batch_id}", "parquet", "snappy")

    writer = (reader.load(source_dir).writeStream.queryName("device_brand_hourly")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_hourly_brand_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """Lines and distinct devices of every hour and brand, over all batches so far."""
    try:
        parts = spark.read.schema(PARTIAL).parquet(result_dir)
    except AnalysisException:
        parts = spark.createDataFrame([], PARTIAL)
    return (parts.groupBy("window_start", "brand", "device_id").agg(F.sum("lines").alias("lines"))
            .groupBy("window_start", "brand").agg(F.sum("lines").alias("lines"), F.count("device_id").alias("devices")))
