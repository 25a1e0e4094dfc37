"""The customer list as it was on any past day, kept from dated deliveries of the whole list.

Next to each other lie the list as of every delivery (``current/as_of=<date>``) and
the versions that each one ended (``ended/valid_to=<date>``). A merge reads the list
before it and writes these two, the list last. Readers go by the latest complete list,
so a merge that was cut off is not seen, and repeating one writes the same again.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sinks.files import write_files

COLUMNS = schemas.CUSTOMERS.fieldNames()
_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CUSTOMERS)


def deliveries(spark: SparkSession, history: str) -> list[dt.date]:
    """Dates of all deliveries merged so far, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{history}/current")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    done = [f.getPath() for f in files.listStatus(folder) if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    return sorted(dt.date.fromisoformat(m[1]) for p in done if (m := re.fullmatch(r"as_of=(\S+)", p.getName())))


def _current(spark: SparkSession, history: str, date: dt.date | None) -> DataFrame:
    schema = f"{_FIELDS}, valid_from date"
    return spark.read.schema(schema).parquet(f"{history}/current/as_of={date}") if date else spark.createDataFrame([], schema)


def merge_delivery(spark: SparkSession, delivery: DataFrame, date: dt.date, history: str) -> None:
    """Merge the customer list delivered on ``date`` into ``history``.

    A customer whose row equals the valid version in every column keeps it. Any other
    row starts a version, and versions that the delivery changed or no longer holds
    end on its date. The latest delivery may be merged again; an earlier one may not.
    """
    merged = deliveries(spark, history)
    if merged and date < merged[-1]:
        raise ValueError(f"a delivery of {merged[-1]} is already merged")
    before = _current(spark, history, max((d for d in merged if d < date), default=None))
    same = reduce(Column.__and__, (F.col(f"held.{c}").eqNullSafe(F.col(f"new.{c}")) for c in COLUMNS))
    both = (before.select("customer_id", F.struct(*COLUMNS, "valid_from").alias("held"))
            .join(delivery.select(*COLUMNS).distinct().select("customer_id", F.struct(*COLUMNS).alias("new")), "customer_id", "full")
            .withColumn("same", F.coalesce(same & F.col("held").isNotNull() & F.col("new").isNotNull(), F.lit(False))))
    ended = both.where(~F.col("same") & F.col("held").isNotNull()).select("held.*")
    write_files(ended, f"{history}/ended/valid_to={date}", "parquet", "snappy")
    valid_from = F.when(F.col("same"), F.col("held.valid_from")).otherwise(F.lit(date))
    write_files(both.where(F.col("new").isNotNull()).select("new.*", valid_from.alias("valid_from")), f"{history}/current/as_of={date}", "parquet", "snappy")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every customer: the delivered columns, valid_from, and valid_to (null while it is valid)."""
    merged = deliveries(spark, history)
    current = _current(spark, history, merged[-1] if merged else None).withColumn("valid_to", F.lit(None).cast("date"))
    try:
        ended = spark.read.schema(f"{_FIELDS}, valid_from date, valid_to date").parquet(f"{history}/ended")
    except AnalysisException:
        return current
    return current.unionByName(ended.where(F.col("valid_to") <= F.lit(merged[-1] if merged else None)))


def customers_on(spark: SparkSession, history: str, date: dt.date) -> DataFrame:
    """The customer list as it was on ``date``."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return read_history(spark, history).where(valid).select(*COLUMNS)
