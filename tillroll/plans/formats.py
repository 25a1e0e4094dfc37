"""Format jobs: ingest delimited exports, round-trip every format and codec, drop repeat rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.text import join_fields
from tillroll.plans.retail import items_once, orders_once
from tillroll.sinks.files import write_delimited, write_files
from tillroll.sources.files import read_delimited_text, read_format, typed_from_text

# Every format and codec the retail jobs write, as (format, codec) pairs.
FORMAT_CODECS = [
    ("text", "none"), ("text", "gzip"), ("text", "bzip2"), ("text", "lz4"),
    ("json", "none"), ("json", "gzip"), ("json", "snappy"), ("json", "deflate"),
    ("parquet", "snappy"), ("parquet", "gzip"), ("parquet", "uncompressed"),
    ("orc", "snappy"), ("orc", "uncompressed"),
    ("avro", "snappy"),
    ("csv", "none"),
]


# --------------------------------------------------------------------------
# Ingest of delimited exports
# --------------------------------------------------------------------------

def conversion_failures(schema: StructType) -> list[Column]:
    """Per column, how many non-null text values do not convert to the declared type."""
    return [F.count(F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(1))).alias(f.name)
            for f in schema.fields]


@dataclass
class Ingested:
    table: DataFrame
    failures: DataFrame


def ingest_delimited(spark: SparkSession, path: str, schema: StructType, sep: str, table: str,
                     out: str, multiline: bool = True) -> Ingested:
    """Read one headerless export by position as text, type it, write Parquet to ``out``.

    Values that do not convert become null; :attr:`Ingested.failures` counts
    them per column, during the same pass. Without ``multiline`` no field may
    hold a line break, and one large file is read by many tasks. Returns the
    written table read back.
    """
    text, seen = read_delimited_text(spark, path, schema.fieldNames(), sep, multiline), Observation()
    write_files(typed_from_text(text.observe(seen, *conversion_failures(schema)), schema), out, "parquet", "snappy")
    failures = spark.createDataFrame([(table, f.name, seen.get.get(f.name, 0)) for f in schema.fields],
                                     "table_name string, column_name string, failed bigint")
    return Ingested(spark.read.schema(schema).parquet(out), failures)


def ingest_retail_exports(spark: SparkSession, exports: dict[str, str], out_base: str) -> dict[str, Ingested]:
    """Ingest every retail export (``table name -> export folder``) into ``<out_base>/<table>``."""
    result = {}
    for table, path in exports.items():
        result[table] = ingest_delimited(spark, path, schemas.RETAIL[table], schemas.RETAIL_SEPARATORS[table],
                                         table, f"{out_base.rstrip('/')}/{table}", table in schemas.FREE_TEXT)
    return result


def export_delimited(df: DataFrame, path: str, sep: str) -> str:
    """Write a table as a headerless delimited export (the input form of :func:`ingest_delimited`)."""
    return write_delimited(df, path, sep)


# --------------------------------------------------------------------------
# Round trip through every format and codec
# --------------------------------------------------------------------------

def rendered_lines(df: DataFrame) -> DataFrame:
    """Each row as tab-joined fields in their text form (the text-format rendering)."""
    return df.select(join_fields("\t", *df.columns).alias("value"))


def multiset_digest(df: DataFrame) -> DataFrame:
    """One row: the number of ``rows`` and a ``digest`` of them that does not depend on their order.

    Each row has two 64-bit hashes of all its values, nulls marked, and the digest
    holds their exact sums. So each task sends one row, however many it reads.
    """
    values = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    total = lambda *salt: F.coalesce(F.sum(F.xxhash64(*salt, *values).cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)"))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.struct(total().alias("a"), total(F.lit("b")).alias("b")).alias("digest"))


def same_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``rows_left``, ``rows_right`` and ``same`` (equal as multisets), without a shuffle of the rows.

    Sides whose digests differ are different. Different sides have equal digests
    only if two independent 64-bit sums agree by chance.
    """
    one, other = multiset_digest(left), multiset_digest(right.select(*left.columns))
    return (one.select(F.col("rows").alias("rows_left"), F.col("digest").alias("_left"))
            .crossJoin(other.select(F.col("rows").alias("rows_right"), F.col("digest").alias("_right")))
            .select("rows_left", "rows_right", ((F.col("rows_left") == F.col("rows_right")) & (F.col("_left") == F.col("_right"))).alias("same")))


def _round_trip_one(spark: SparkSession, table: str, df: DataFrame, fmt: str, codec: str,
                    base: str) -> tuple:
    path = f"{base.rstrip('/')}/{table}/{fmt}-{codec}"
    schema = df.schema
    written = rendered_lines(df) if fmt == "text" else df
    if fmt == "csv":
        write_delimited(written, path, ",", codec)
    elif fmt == "json":
        write_files(written, path, "json", codec, options={"ignoreNullFields": "false"})
    else:
        write_files(written, path, fmt, codec)
    back = read_format(spark, path, fmt, schema=None if fmt == "text" else schema)
    if fmt != "text":
        back = back.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    cmp = same_multiset(written, back).first()
    return (table, fmt, codec, cmp["rows_left"], cmp["rows_right"], bool(cmp["same"]))


def round_trip_tables(spark: SparkSession, tables: dict[str, DataFrame], base: str,
                      format_codecs: list[tuple[str, str]] = FORMAT_CODECS,
                      parallelism: int = 8) -> DataFrame:
    """Write each table in every format and codec under ``base``, read it back and compare.

    One row per table, format and codec: rows written, rows read and whether
    they are the same multiset. The writes are independent Spark jobs and run
    a few at a time.
    """
    work = [(t, df, fmt, codec) for t, df in tables.items() for fmt, codec in format_codecs]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda w: _round_trip_one(spark, w[0], w[1], w[2], w[3], base), work))
    return spark.createDataFrame(
        rows, "table_name string, format string, codec string, rows_written bigint, rows_read bigint, "
              "same_rows boolean")


# --------------------------------------------------------------------------
# Re-delivered repeat rows
# --------------------------------------------------------------------------

@dataclass
class Deduplicated:
    order_items: DataFrame
    orders: DataFrame
    report: DataFrame


def dedupe_order_items(spark: SparkSession, order_items: DataFrame, orders: DataFrame,
                       items_out: str, orders_out: str) -> Deduplicated:
    """Write one row per order item id and one per order id; report the repeat rows each table lost."""
    item_cols = schemas.ORDER_ITEMS.fieldNames()
    order_cols = schemas.ORDERS.fieldNames()
    write_files(items_once(order_items, *item_cols[1:]), items_out, "parquet", "snappy")
    write_files(orders_once(orders, *order_cols[1:]), orders_out, "parquet", "snappy")
    items_back = spark.read.parquet(items_out)
    orders_back = spark.read.parquet(orders_out)
    counts = [("retail_order_items", order_items.count(), items_back.count()),
              ("retail_orders", orders.count(), orders_back.count())]
    report = spark.createDataFrame([(t, i, o, i - o) for t, i, o in counts],
                                   "table_name string, rows_in bigint, rows_out bigint, repeats_removed bigint")
    return Deduplicated(items_back, orders_back, report)
