"""Every export writes the format, codec, file count and folder layout it promises."""

import glob
import os
import re

import pytest

from tillroll.plans.formats import same_multiset
from tillroll.plans import exports
from tillroll.sinks.files import write_delimited, write_files
from tillroll.sources.files import read_table_file

from compare import tables


def parts(folder):
    return sorted(os.path.basename(p) for p in glob.glob(os.path.join(folder, "part-*")))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """The sf0.001 tables in the forms the exports read: exports, Avro, epoch Parquet and catalog views."""
    base = tables("sf0.001")
    root = str(tmp_path_factory.mktemp("staged"))
    t = {name: read_table_file(spark, base, name) for name in
         ("retail_customers", "retail_orders", "retail_order_items", "retail_products", "retail_categories")}
    write_delimited(t["retail_customers"], f"{root}/customers.tsv", "\t")
    write_delimited(t["retail_categories"], f"{root}/categories.csv", ",")
    write_delimited(t["retail_products"], f"{root}/products.csv", ",")
    write_files(t["retail_customers"], f"{root}/customers.avro", "avro", "snappy")
    write_files(t["retail_products"], f"{root}/products.avro", "avro", "snappy")
    exports.orders_epoch_parquet(spark, t["retail_orders"], f"{root}/orders.epoch")
    t["retail_customers"].createOrReplaceTempView("staged_customers")
    t["retail_orders"].createOrReplaceTempView("staged_orders")
    return root, t


EXPECTED = {
    "customer_names_in_state": (r"part-.*\.txt$", None),
    "customers_in_city": (r"part-.*\.snappy\.orc$", None),
    "customer_counts_by_state": (r"part-.*\.gz\.parquet$", None),
    "customer_short_names": (r"part-.*\.txt\.bz2$", None),
    "customers_named_like": (r"part-.*\.snappy\.parquet$", None),
    "orders_with_status": (r"part-.*\.json\.gz$", None),
    "orders_in_month": (r"part-.*\.json\.snappy$", None),
    "orders_status_or_month": (r"part-.*\.json$", None),
    "orders_in_year": (r"part-.*\.gz\.parquet$", None),
    "categories_as_delimited": (r"part-.*\.txt\.lz4$", None),
    "products_above_price": (r"part-.*\.snappy\.parquet$", None),
    "product_price_list": (r"part-.*\.json$", None),
    "category_price_stats": (r"part-.*\.json\.deflate$", None),
    "frequent_customers": (r"part-.*\.txt\.gz$", 1),
    "customer_order_counts": (r"part-[^.]*-c000\.orc$", 1),
    "large_orders": (r"part-.*\.snappy\.parquet$", None),
    "monthly_status_counts": (r"part-.*\.snappy\.parquet$", None),
    "top_products_by_revenue": (r"part-.*\.txt$", 1),
}


def run(spark, name, root, t, out):
    calls = {
        "customer_names_in_state": lambda: exports.customer_names_in_state(spark, f"{root}/customers.tsv", out),
        "customers_in_city": lambda: exports.customers_in_city(spark, f"{root}/customers.tsv", out),
        "customer_counts_by_state": lambda: exports.customer_counts_by_state(spark, f"{root}/customers.tsv", out),
        "customer_short_names": lambda: exports.customer_short_names(spark, f"{root}/customers.avro", out),
        "customers_named_like": lambda: exports.customers_named_like(spark, "staged_customers", out),
        "orders_with_status": lambda: exports.orders_with_status(spark, f"{root}/orders.epoch", out),
        "orders_in_month": lambda: exports.orders_in_month(spark, f"{root}/orders.epoch", out),
        "orders_status_or_month": lambda: exports.orders_status_or_month(spark, f"{root}/orders.epoch", out),
        "orders_in_year": lambda: exports.orders_in_year(spark, "staged_orders", out),
        "categories_as_delimited": lambda: exports.categories_as_delimited(spark, f"{root}/categories.csv", out),
        "products_above_price": lambda: exports.products_above_price(spark, f"{root}/products.avro", out),
        "product_price_list": lambda: exports.product_price_list(spark, f"{root}/products.avro", out),
        "category_price_stats": lambda: exports.category_price_stats(spark, f"{root}/products.csv",
                                                                     f"{root}/categories.csv", out),
        "frequent_customers": lambda: exports.frequent_customers(spark, t["retail_customers"], t["retail_orders"],
                                                                 out, more_than=1),
        "customer_order_counts": lambda: exports.customer_order_counts(spark, t["retail_customers"],
                                                                       t["retail_orders"], out),
        "large_orders": lambda: exports.large_orders(spark, t["retail_customers"], t["retail_orders"],
                                                     t["retail_order_items"], out),
        "monthly_status_counts": lambda: exports.monthly_status_counts(spark, t["retail_orders"], out),
        "top_products_by_revenue": lambda: exports.top_products_by_revenue(
            spark, t["retail_categories"], t["retail_products"], t["retail_order_items"], out),
    }
    return calls[name]()


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_export_codec_and_file_count(spark, staged, scratch, name):
    root, t = staged
    out = f"{scratch}/{name}"
    result = run(spark, name, root, t, out)
    pattern, count = EXPECTED[name]
    files = parts(out)
    assert files and all(re.search(pattern, f) for f in files), files
    if count is not None:
        assert len(files) == count
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    first = result.count()
    # Rerunning replaces the folder instead of adding to it.
    assert run(spark, name, root, t, out).count() == first


def test_enriched_lines_are_partitioned_by_month(spark, scratch):
    base = tables("sf0.001")
    t = {n: read_table_file(spark, base, n) for n in
         ("retail_orders", "retail_order_items", "retail_customers", "retail_products", "retail_categories")}
    back = exports.order_lines_enriched(spark, t["retail_orders"], t["retail_order_items"], t["retail_customers"],
                                        t["retail_products"], t["retail_categories"], f"{scratch}/wide")
    folders = sorted(d for d in os.listdir(f"{scratch}/wide") if d.startswith("order_month="))
    months = sorted({r.order_month for r in back.select("order_month").collect()})
    assert folders == [f"order_month={m}" for m in months]


def test_tables_are_compared_without_moving_their_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a long, b long, c string")
    left = table((1, None, "x"), (None, 1, ""), (1, None, "x"))
    same = lambda *rows: tuple(same_multiset(left, table(*rows)).first())
    assert same((None, 1, ""), (1, None, "x"), (1, None, "x")) == (3, 3, True)
    assert same((None, 1, ""), (None, 1, ""), (1, None, "x")) == (3, 3, False)
    assert same((None, 1, ""), (None, 1, "x"), (1, None, "x")) == (3, 3, False)
    assert same((None, 1, None), (1, None, "x"), (1, None, "x")) == (3, 3, False)
    assert same((None, 1, ""), (1, None, "x")) == (3, 2, False)
    assert same() == (3, 0, False) and tuple(same_multiset(table(), table()).first()) == (0, 0, True)
    assert "hashpartitioning" not in same_multiset(left, left)._jdf.queryExecution().executedPlan().toString()
