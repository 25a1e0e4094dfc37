"""Sinks, catalog tables, account exports, streams with restarts, and the shape of the physical plans."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import accounts as acc
from tillroll.plans import approximate, catalog, formats, retail
from tillroll.plans import runs
from tillroll.sinks.files import UnsafeOutputError, write_files
from tillroll.sources.files import read_table_file

from compare import tables


def account_rows(spark, states):
    rows = [(i, "F", None, "a", "c", s, None, None, None, None, 1.5) for i, s in enumerate(states)]
    schema = schemas.ACCOUNTS
    return spark.createDataFrame(rows, schema).withColumn(
        "created_at", F.lit("2010-01-01 00:00:00").cast("timestamp_ntz"))


def test_state_export_replaces_only_its_folder(spark, scratch):
    df = account_rows(spark, ["CA", "CA", "NY", "ca", None])
    acc.export_accounts_in_state(df, scratch, "CA")
    acc.export_accounts_in_state(df, scratch, "NY")
    acc.export_accounts_in_state(df.where(F.col("state") != "CA"), scratch, "CA")
    assert spark.read.parquet(f"{scratch}/NY").count() == 1
    assert spark.read.schema(schemas.ACCOUNTS).parquet(f"{scratch}/CA").count() == 0
    for bad in ["", "a/b", "..", " CA", "CA "]:
        with pytest.raises(acc.BadStateError):
            acc.export_accounts_in_state(df, scratch, bad)


def test_every_state_gets_its_own_folder_and_bad_states_are_quarantined(spark, scratch):
    df = account_rows(spark, ["CA", "ca", "NY", "", None, "Ca ", "a/b", ".."])
    folders = acc.export_accounts_by_state(df, f"{scratch}/out", f"{scratch}/stage", f"{scratch}/bad")
    assert sorted(os.path.basename(f) for f in folders) == ["CA", "NY", "ca"]
    assert spark.read.parquet(f"{scratch}/out/ca").collect()[0].state == "ca"
    assert acc.read_exported_states(spark, folders).count() == 3
    assert spark.read.parquet(f"{scratch}/bad").count() == 5
    # A second export replaces the folder of its own state only, and keeps the old one under another name.
    assert acc.export_accounts_by_state(account_rows(spark, ["CA", "CA"]), f"{scratch}/out", f"{scratch}/stage", f"{scratch}/bad") == folders[:1]
    assert acc.read_exported_states(spark, folders).count() == 4
    assert sum(name.startswith("CA.replaced-") for name in os.listdir(f"{scratch}/out")) == 1


def test_account_job_without_state_prints_usage(capsys):
    from tillroll.jobs.accounts_by_state import main
    assert main([]) == 1
    assert "usage" in capsys.readouterr().err


def test_output_inside_an_input_is_refused(spark, scratch):
    write_files(spark.range(3), f"{scratch}/t", "parquet", "snappy")
    src = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(UnsafeOutputError):
        write_files(src, f"{scratch}/t", "parquet", "snappy")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_catalog_jobs_replace_and_survive_a_forgotten_catalog(spark, scratch):
    cats = read_table_file(spark, tables("sf0.001"), "retail_categories")
    first = catalog.replicate_categories(cats, "replica_db", "cats", location=f"{scratch}/db").count()
    again = catalog.replicate_categories(cats, "replica_db", "cats", location=f"{scratch}/db").count()
    assert first == again == cats.count()
    # An earlier session's files at a managed location the catalog does not know yet.
    from tillroll.sinks.catalog import managed_location
    write_files(cats, managed_location(spark, "replica_db.cats_left_over"), "parquet", "snappy")
    saved = catalog.replicate_categories(cats, "replica_db", "cats_left_over", location=f"{scratch}/db")
    assert saved.count() == cats.count()
    parted = catalog.partition_categories(cats, "default.cats_by_department")
    plan = catalog.department_rows(parted, 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "category_department_id" in plan
    assert {r.category_department_id for r in catalog.department_rows(parted, 3).collect()} == {3}
    text = catalog.categories_text_table(cats, "cats_text")
    assert sorted(tuple(r) for r in text.collect()) == sorted(tuple(r) for r in cats.collect())
    ext = catalog.customers_external_table(read_table_file(spark, tables("sf0.001"), "retail_customers"),
                                           "cust_ext", f"{scratch}/ext")
    n = ext.count()
    spark.sql("DROP TABLE cust_ext")
    assert spark.read.parquet(f"{scratch}/ext").count() == n


def test_round_trip_keeps_tricky_text(spark, scratch):
    # Made-up rows with separators, quotes, empty and null values.
    df = spark.createDataFrame([(1, 2, 'a,b\t"c" d'), (2, None, ""), (3, 4, None), (4, 5, " padded ")],
                               schemas.CATEGORIES)
    report = formats.round_trip_tables(spark, {"t": df}, scratch).collect()
    assert len(report) == len(formats.FORMAT_CODECS)
    assert all(r.same_rows and r.rows_read == r.rows_written == 4 for r in report), report
    # A line break survives every format that quotes or encodes values; text lines cannot hold one.
    broken = spark.createDataFrame([(1, 2, "first\nsecond")], schemas.CATEGORIES)
    encoded = [fc for fc in formats.FORMAT_CODECS if fc[0] != "text"]
    report = formats.round_trip_tables(spark, {"b": broken}, f"{scratch}/b", encoded).collect()
    assert all(r.same_rows for r in report), report


def test_ingest_counts_values_that_do_not_convert(spark, scratch):
    text = spark.createDataFrame([("1", "10", "7", "2", "3.5", "1.75"), ("x", "10", "7", "300", "", "1")],
                                 schemas.ORDER_ITEMS.fieldNames())
    formats.export_delimited(text, f"{scratch}/items", ",")
    got = formats.ingest_delimited(spark, f"{scratch}/items", schemas.ORDER_ITEMS, ",", "items", f"{scratch}/out")
    fails = {r.column_name: r.failed for r in got.failures.collect()}
    assert fails["order_item_id"] == 1 and fails["order_item_quantity"] == 1 and fails["order_item_subtotal"] == 1
    assert got.table.count() == 2


def test_quantiles_are_within_one_percent_of_rank(spark):
    orders = read_table_file(spark, tables("sf0.01"), "retail_orders")
    items = read_table_file(spark, tables("sf0.01"), "retail_order_items")
    got = {r.month: r for r in approximate.approx_order_value_quantiles(orders, items).collect()}
    per_order = (retail.item_totals_per_order(items).join(retail.orders_once(orders, "order_date"), "order_id")
                 .select(F.substring("order_date", 1, 7).alias("month"), F.col("revenue").cast("double").alias("v"))
                 .collect())
    by_month = {}
    for r in per_order:
        by_month.setdefault(r.month, []).append(r.v or 0.0)
    for month, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[month].orders == n
        for q, value in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_customers_groups_are_exact(spark):
    cust = read_table_file(spark, tables("odd"), "retail_customers")
    orders = read_table_file(spark, tables("odd"), "retail_orders")
    got = {(r.customer_state, r.year): r.approx_customers
           for r in approximate.approx_customers_per_state(cust, orders).collect()}
    exact = (orders.join(cust, orders.order_customer_id == cust.customer_id)
             .groupBy("customer_state", F.year(F.substring("order_date", 1, 10).cast("date")).alias("year"))
             .agg(F.countDistinct("customer_id").alias("n")).collect())
    assert set(got) == {(r.customer_state, r.year) for r in exact}
    for r in exact:
        assert abs(got[(r.customer_state, r.year)] - r.n) <= max(2, 0.05 * r.n)


PLAN_JOBS = ["department_revenue", "state_revenue", "late_entered_orders", "sku_pair_counts", "lookup_brands",
             "device_last_seen", "orphan_order_items", "top_products_per_category", "customer_lifetime_revenue"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    df = getattr(runs, f"run_{name}")(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, scratch):
    orders = read_table_file(spark, tables("sf0.001"), "retail_orders")
    write_files(retail.orders_epoch(orders), f"{scratch}/epoch", "parquet", "snappy")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = retail.orders_in_month(spark.read.parquet(f"{scratch}/epoch"))._jdf.queryExecution() \
        .executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(order_status), IsNotNull(order_date), EqualTo(order_status,PENDING)" in plan
    assert "GreaterThanOrEqual(order_date,1372636800000)" in plan
    top = retail.top_products_by_revenue(*[read_table_file(spark, tables("sf0.001"), t) for t in
                                          ("retail_categories", "retail_products", "retail_order_items")])
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_partition_sizing_grows_with_input():
    from tillroll.session import sized_conf
    small, large = sized_conf(10 * 1024 ** 2), sized_conf(100 * 1000 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(large["spark.sql.shuffle.partitions"]) > 300_000
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


def test_work_folder_is_the_checkpoint_folder(spark):
    from tillroll.session import dataset_tag, job_output, work_dir
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == configured.rstrip("/")
    assert dataset_tag("/a/sf0.01") != dataset_tag("/b/sf0.01")
    assert job_output(spark, "/a/sf0.01", "job", "x").startswith(work_dir(spark) + "/tillroll/")


def test_output_among_input_files_is_refused(spark, scratch):
    write_files(spark.range(3), f"{scratch}/t", "parquet", "snappy")
    src = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(UnsafeOutputError):
        write_files(src, f"{scratch}/t/inside", "parquet", "snappy")
    write_files(src, f"{scratch}/elsewhere", "parquet", "snappy")
    assert spark.read.parquet(f"{scratch}/elsewhere").count() == 3
