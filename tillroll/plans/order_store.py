"""An order table partitioned by month that takes deliveries of new and changed orders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll import schemas
from tillroll.functions.dates import day_of, month_text
from tillroll.plans.retail import orders_once
from tillroll.sinks.files import write_files

STORED = StructType([*schemas.ORDERS.fields, StructField("order_month", StringType(), True)])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException:  # nothing has been written there yet
        return spark.createDataFrame([], STORED)


def _complete(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _replace_months(spark: SparkSession, staging: str, table: str) -> None:
    """Put the staged months in place of the table's, then empty the staging folder."""
    staged = _stored(spark, staging)
    if not staged.isEmpty():
        (staged.hint("rebalance", "order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_month").parquet(table))
        write_files(spark.createDataFrame([], STORED), staging, "parquet", "snappy")


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The stored orders, one row per order id."""
    return _stored(spark, table).where(F.col("order_id").isNotNull())


def merge_orders(spark: SparkSession, delivery: DataFrame, table: str, staging: str, newest: str | None = None) -> DataFrame:
    """Merge ``delivery`` into the order table at ``table``; return the table.

    New orders are added, known ones take the delivered row, and all others
    stay. Only months that hold a delivered order, before or after, are
    written. They are first completed in ``staging``, a folder kept for this
    table: a merge that was cut off while it replaced months is finished from
    there by the next one. Repeating a delivery changes nothing. One merge may
    run at a time. A delivered row without an order id is ignored.

    If a delivery may hold several versions of an order, ``newest`` names the column
    whose greatest value marks the one to keep. Versions that it does not tell apart
    are an error, and nothing is merged.
    """
    if _complete(spark, staging):
        _replace_months(spark, staging, table)
    delivery = delivery.where(F.col("order_id").isNotNull())
    if newest:
        latest = delivery.groupBy("order_id").agg(F.max(newest).alias("_newest")).select(F.struct("*").alias("_latest"))
        delivery = delivery.join(latest, (F.col("order_id") == F.col("_latest.order_id")) & F.col(newest).eqNullSafe(F.col("_latest._newest")))
    fresh = (orders_once(delivery, *schemas.ORDERS.fieldNames()[1:])
             .withColumn("order_month", month_text(day_of(F.col("order_date")))))
    twice = fresh.groupBy("order_id").count().where("count > 1").select("order_id").first()
    if twice:
        raise ValueError(f"the delivery holds several versions of order {twice[0]}")
    stored = read_orders(spark, table)
    moved_from = stored.select("order_id", "order_month").join(fresh.select("order_id"), "order_id", "left_semi")
    months = [r[0] for r in fresh.select("order_month").union(moved_from.select("order_month")).distinct().collect()]
    touched = F.coalesce(F.col("order_month").isin([m for m in months if m]), F.lit(False))
    if None in months:
        touched = touched | F.col("order_month").isNull()
    merged = stored.where(touched).join(fresh, "order_id", "left_anti").unionByName(fresh)
    # A month that lost its last order still has to be replaced: a row without an id, which readers skip, does that.
    names = spark.createDataFrame([(m,) for m in months], "order_month string")
    held = merged.select(F.col("order_month").alias("held")).distinct()
    emptied = names.join(held, F.col("order_month").eqNullSafe(F.col("held")), "left_anti")
    write_files(merged.unionByName(emptied, allowMissingColumns=True), staging, "parquet", "snappy")
    _replace_months(spark, staging, table)
    return read_orders(spark, table)
