"""File-to-file jobs: read a source in its format, transform, write the sink, return what was written.

Every job takes its input and output locations as arguments, replaces the
output folder, and returns the written data read back (for sinks that keep
types) or the typed result (for text sinks whose lines are rendered from it).
Sources are read with declared schemas; codecs are always named explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import retail
from tillroll.session import work_dir
from tillroll.sinks.files import check_output, write_files, write_json, write_text
from tillroll.sources.files import read_avro, read_delimited, read_delimited_text


def materialized(df: DataFrame, out: str) -> DataFrame:
    """Compute ``df`` once into the session checkpoint folder, keeping its partitions and order.

    Used where a job both writes a result and returns it, so the plan is not
    run twice; the checkpoint is a reliable copy that survives executor loss.
    The checkpoint no longer tells its inputs, so ``out`` is checked here.
    """
    check_output(df, out)
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _customers_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.CUSTOMERS, sep="\t")


# --- customers ------------------------------------------------------------

def customer_names_in_state(spark: SparkSession, customers_tsv: str, out: str, state: str = "CA") -> DataFrame:
    """Tab-separated customers -> ``first last`` text lines of one state (uncompressed)."""
    write_text(retail.customer_names_in_state(_customers_tsv(spark, customers_tsv), state), out, "none")
    return spark.read.text(out)


def customers_in_city(spark: SparkSession, customers_tsv: str, out: str, city: str = "Caguas") -> DataFrame:
    """Tab-separated customers read as text, id typed -> one city's customers as Snappy ORC."""
    text = read_delimited_text(spark, customers_tsv, schemas.CUSTOMERS.fieldNames(), sep="\t")
    typed = text.withColumn("customer_id", text["customer_id"].try_cast("bigint"))
    write_files(retail.customers_in_city(typed, city), out, "orc", "snappy")
    return spark.read.orc(out)


def customer_counts_by_state(spark: SparkSession, customers_tsv: str, out: str,
                             pattern: str = "M%") -> DataFrame:
    """Tab-separated customers -> customers per state with a matching first name, gzip Parquet."""
    write_files(retail.customer_counts_by_state(_customers_tsv(spark, customers_tsv), pattern),
                out, "parquet", "gzip")
    return spark.read.parquet(out)


def customer_short_names(spark: SparkSession, customers_avro: str, out: str) -> DataFrame:
    """Avro customers -> ``id<TAB>initial last`` lines, bzip2 text."""
    write_text(retail.customer_short_names(read_avro(spark, customers_avro)), out, "bzip2")
    return spark.read.text(out)


def customers_named_like(spark: SparkSession, customers_table: str, out: str,
                         pattern: str = "Rich%") -> DataFrame:
    """Catalog customers -> customers whose first name matches ``pattern``, Snappy Parquet."""
    write_files(retail.customers_named_like(spark.table(customers_table), pattern), out, "parquet", "snappy")
    return spark.read.parquet(out)


# --- orders ---------------------------------------------------------------

def orders_epoch_parquet(spark: SparkSession, orders: DataFrame, out: str) -> DataFrame:
    """Orders -> Parquet with the date as epoch milliseconds (the input of the status and month jobs)."""
    write_files(retail.orders_epoch(orders), out, "parquet", "snappy")
    return spark.read.parquet(out)


def orders_with_status(spark: SparkSession, orders_epoch: str, out: str, status: str = "COMPLETE") -> DataFrame:
    """Epoch-date Parquet orders -> one status with ``yyyy-MM-dd`` dates, gzip JSON."""
    write_json(retail.orders_with_status(spark.read.parquet(orders_epoch), status), out, "gzip")
    return spark.read.schema("order_id bigint, order_date string, order_status string").json(out)


def orders_in_month(spark: SparkSession, orders_epoch: str, out: str, status: str = "PENDING",
                    month: str = "2013-07") -> DataFrame:
    """Epoch-date Parquet orders -> one status and one month, Snappy JSON."""
    write_json(retail.orders_in_month(spark.read.parquet(orders_epoch), status, month), out, "snappy")
    return spark.read.schema("order_date string, order_status string").json(out)


def orders_status_or_month(spark: SparkSession, orders_epoch: str, out: str, status: str = "PENDING",
                           month: str = "2013-07") -> DataFrame:
    """Epoch-date Parquet orders -> one status or one month, uncompressed JSON."""
    write_json(retail.orders_status_or_month(spark.read.parquet(orders_epoch), status, month), out, "none")
    return spark.read.schema("order_date string, order_status string").json(out)


def orders_in_year(spark: SparkSession, orders_table: str, out: str, year: int = 2013) -> DataFrame:
    """Catalog orders -> orders of one calendar year, gzip Parquet."""
    write_files(retail.orders_in_year(spark.table(orders_table), year), out, "parquet", "gzip")
    return spark.read.parquet(out)


def monthly_status_counts(spark: SparkSession, orders: DataFrame, out: str,
                          status: str = "SUSPECTED_FRAUD") -> DataFrame:
    """Orders -> per-month counts of one status, newest first, Snappy Parquet."""
    write_files(retail.monthly_status_counts(orders, status), out, "parquet", "snappy")
    return spark.read.parquet(out).orderBy(F.desc("order_date"))


def frequent_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame, out: str,
                       pattern: str = "M%", more_than: int = 5) -> DataFrame:
    """Busiest matching customers, written as one gzip file of ``fname|lname|count`` lines in order."""
    result = materialized(retail.frequent_customers(customers, orders, pattern, more_than), out)
    write_text(retail.pipe_lines(result), out, "gzip", single_file=True)
    return result


def customer_order_counts(spark: SparkSession, customers: DataFrame, orders: DataFrame, out: str,
                          year: int = 2014, status: str = "COMPLETE") -> DataFrame:
    """Completed orders of one year per customer, most first, as exactly one uncompressed ORC file."""
    write_files(retail.customer_order_counts(customers, orders, year, status), out, "orc", "none",
                single_file=True)
    return spark.read.orc(out)


def large_orders(spark: SparkSession, customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                 out: str, status: str = "COMPLETE", more_than: float = 500) -> DataFrame:
    """Large completed orders with the customer's name, Snappy Parquet."""
    write_files(retail.large_orders(customers, orders, order_items, status, more_than), out, "parquet", "snappy")
    return spark.read.parquet(out)


# --- products and categories ----------------------------------------------

def categories_as_delimited(spark: SparkSession, categories_csv: str, out: str, sep: str = "\t") -> DataFrame:
    """Comma-separated categories -> one ``sep``-joined line per category, lz4 text."""
    categories = read_delimited(spark, categories_csv, schemas.CATEGORIES, sep=",")
    write_text(retail.categories_as_delimited(categories, sep), out, "lz4")
    return spark.read.text(out)


def products_above_price(spark: SparkSession, products_avro: str, out: str, price: float = 1000.0) -> DataFrame:
    """Avro products -> products priced above ``price``, Snappy Parquet."""
    write_files(retail.products_above_price(read_avro(spark, products_avro), price), out, "parquet", "snappy")
    return spark.read.parquet(out)


def product_price_list(spark: SparkSession, products_avro: str, out: str) -> DataFrame:
    """Avro products -> id and price, uncompressed JSON."""
    write_json(retail.product_price_list(read_avro(spark, products_avro)), out, "none")
    return spark.read.schema("product_id bigint, product_price double").json(out)


def category_price_stats(spark: SparkSession, products_csv: str, categories_csv: str, out: str) -> DataFrame:
    """Comma-separated products and categories -> price statistics per category, deflate JSON."""
    products = read_delimited(spark, products_csv, schemas.PRODUCTS, sep=",")
    categories = read_delimited(spark, categories_csv, schemas.CATEGORIES, sep=",")
    write_json(retail.category_price_stats(products, categories), out, "deflate")
    return spark.read.schema(
        "category_name string, max_price double, min_price double, avg_price double").json(out)


def top_products_by_revenue(spark: SparkSession, categories: DataFrame, products: DataFrame,
                            order_items: DataFrame, out: str, category: str = "Accessories",
                            n: int = 5) -> DataFrame:
    """Top products of a category name, written as ``category|product|revenue`` lines in rank order."""
    result = materialized(retail.top_products_by_revenue(categories, products, order_items, category, n), out)
    write_text(retail.pipe_lines(result), out, "none", single_file=True)
    return result


def order_lines_enriched(spark: SparkSession, orders: DataFrame, order_items: DataFrame,
                         customers: DataFrame, products: DataFrame, categories: DataFrame,
                         out: str) -> DataFrame:
    """The wide order-line table written as Parquet partitioned by order month."""
    wide = retail.order_lines_enriched(orders, order_items, customers, products, categories)
    # Tasks hold whole months, or parts of a large one, so the number of files follows the data.
    write_files(wide.hint("rebalance", "order_month"), out, "parquet", "snappy", partition_by=["order_month"])
    back = spark.read.parquet(out)
    return back.select(*wide.columns)


def order_sku_lines_from_items(spark: SparkSession, order_items: DataFrame, out: str) -> DataFrame:
    """Each order's items as an order-to-SKU-list line; the lines are written as text."""
    write_text(retail.order_sku_lines_from_items(order_items).select("value"), out, "none")
    back = spark.read.text(out)
    return back.select(F.split("value", " ", 2)[0].cast("bigint").alias("order_id"), "value")
