"""Outputs that must not destroy inputs, returned order, late stream lines and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from compare import tables
from tillroll import schemas
from tillroll.operators import max_of_smaller_ids
from tillroll.plans import accounts, devices, exports, retail, runs
from tillroll.sinks.catalog import save_external_table
from tillroll.sinks.files import UnsafeOutputError
from tillroll.streaming import read_hourly_brand_counts, start_device_brand_hourly
from tillroll.streaming.hourly import hourly_brand_rows


def _copy(spark, name, folder):
    spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").write.parquet(folder)
    return spark.read.parquet(folder)


def test_jobs_refuse_to_replace_their_own_input(spark, scratch):
    customers, orders = _copy(spark, "retail_customers", f"{scratch}/customers"), _copy(spark, "retail_orders", f"{scratch}/orders")
    n = orders.count()
    with pytest.raises(UnsafeOutputError):
        exports.frequent_customers(spark, customers, orders, f"{scratch}/orders")
    with pytest.raises(UnsafeOutputError):
        save_external_table(customers, "customers_over_input", f"{scratch}/customers")
    items, products, categories = (_copy(spark, f"retail_{t}", f"{scratch}/{t}") for t in ("order_items", "products", "categories"))
    with pytest.raises(UnsafeOutputError):
        exports.top_products_by_revenue(spark, categories, products, items, f"{scratch}/order_items")
    assert spark.read.parquet(f"{scratch}/orders").count() == n and items.count() and customers.count()


def test_returned_rows_keep_their_order_over_many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for job in (runs.run_regroup_order_skus, runs.run_invert_order_skus):
            keys = [r.value.split(" ")[0] for r in job(spark, tables("sf0.001")).collect()]
            assert keys == sorted(keys) and len(keys) > 10
        months = [r[0] for r in runs.run_monthly_status_counts(spark, tables("sf0.001")).collect()]
        assert months == sorted(months, reverse=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


# Log lines made up for this test.
LINE = "2014-02-03:04:05:06, Heron P2A, {}, 1, 2, 3, 4, 5, 6, TRUE, enabled, disabled, {}, -3.7"


def test_a_line_months_late_counts_in_its_hour_after_a_restart(spark, scratch):
    brands = spark.createDataFrame([("P2A", "Heron")], "model_code string, brand string")
    os.mkdir(f"{scratch}/in")
    waves = [[LINE.format("a", 1), LINE.format("a", 1)], [LINE.replace("2014-02", "2014-06").format("b", 1)], [LINE.format("c", 1), LINE.format("a", 1)]]
    for i, wave in enumerate(waves):
        with open(f"{scratch}/in/{i}.txt", "w") as f:
            f.write("\n".join(wave))
        start_device_brand_hourly(spark, f"{scratch}/in", brands, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    got = {str(r.window_start): (r.brand, r.lines, r.devices) for r in read_hourly_brand_counts(spark, f"{scratch}/out").collect()}
    assert got == {"2014-02-03 04:00:00": ("Heron", 4, 2), "2014-06-03 04:00:00": ("Heron", 1, 1)}


def test_only_plain_decimals_are_coordinates(spark):
    texts = ["41.5", "-7", "+.5", "NaN", "Infinity", "37.8d", "0x1p3", "1e3", ""]
    parsed = devices.device_log_typed(spark.createDataFrame([(LINE.format(i, t),) for i, t in enumerate(texts)], "value string"))
    assert sorted(r.device_id for r in parsed.rows.collect()) == ["0", "1", "2"]


def test_each_log_line_is_split_once(spark):
    lines = spark.read.parquet(f"{tables('sf0.001')}/device_log_lines.parquet")
    brands = spark.read.parquet(f"{tables('sf0.001')}/model_brands.parquet")
    for df in (devices.device_log_typed(lines).rows, devices.parse_device_log(lines).rows, devices.parse_device_log_tagged(lines), hourly_brand_rows(lines, brands)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_order_items_are_shuffled_once_for_totals_per_order(spark):
    items = spark.read.parquet(f"{tables('sf0.001')}/retail_order_items.parquet")
    assert retail.item_totals_per_order(items)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_state_that_looks_like_a_pattern_is_read_alone(spark, scratch):
    rows = spark.read.schema(schemas.ACCOUNTS).parquet(f"{tables('sf0.001')}/accounts.parquet").limit(3).collect()
    states = ["CA", "CB", "C*"]
    df = spark.createDataFrame([tuple(s if f == "state" else r[f] for f in schemas.ACCOUNTS.fieldNames()) for r, s in zip(rows, states)], schemas.ACCOUNTS)
    folders = accounts.export_accounts_by_state(df, f"{scratch}/s", f"{scratch}/staging", f"{scratch}/bad")
    assert sorted(r.state for r in accounts.read_exported_states(spark, folders).collect()) == sorted(states)


def test_money_in_text_lines_has_no_exponent(spark):
    assert retail.pipe_lines(spark.createDataFrame([("a", 12345678.9)], "n string, r double")).first()[0] == "a|12345678.90"


def test_id_ranges_are_even_with_an_outlier(spark):
    df = spark.range(6000).union(spark.range(10**12, 10**12 + 1)).select("id", (F.col("id") % 97).alias("v"))
    out = max_of_smaller_ids(df, "id", "v", "before", ranges=6)
    assert out.where("id > 97").agg(F.min("before"), F.max("before")).first() == (96, 96)
    assert out.where("id = 0").first().before is None and out.count() == 6001
