"""Runners over a folder of Parquet tables: ``run_<job>(spark, tables)``.

``tables`` is a folder holding ``<name>.parquet`` for every input table. Each
runner reads the whole tables it needs, runs its job and returns a DataFrame
with the job's result. Jobs with a sink write under the session work folder
(``spark.checkpoint.dir``), in ``tillroll/<tables tag>/<job>/``.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import accounts as acc
from tillroll.plans import (approximate, breaks, catalog, cleaning, demand, devices, exports, formats, lifetimes, locations,
                            meetings, network, order_skus, prices, purchase_paths, reach, retail, sales_report, sharing,
                            suggestions)
from tillroll.schemas import RETAIL
from tillroll.session import job_output
from tillroll.functions.devicelog import FIELDS
from tillroll.sinks.files import write_files, write_rows_and_quarantine, write_text
from tillroll.sources.files import read_table_file


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table_file(spark, tables, name)


def _quarantine(spark: SparkSession, tables: str, job: str, bad: DataFrame) -> None:
    write_files(bad, job_output(spark, tables, job, "quarantine"), "parquet", "snappy")


# --- retail reports ---------------------------------------------------------

def run_department_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return retail.department_revenue(_t(spark, tables, "retail_categories"), _t(spark, tables, "retail_products"),
                                     _t(spark, tables, "retail_order_items"))


def run_category_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return retail.category_revenue(_t(spark, tables, "retail_categories"), _t(spark, tables, "retail_products"),
                                   _t(spark, tables, "retail_order_items"))


def run_state_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return retail.state_revenue(_t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"),
                                _t(spark, tables, "retail_order_items"))


def run_product_units_sold(spark: SparkSession, tables: str) -> DataFrame:
    return retail.product_units_sold(_t(spark, tables, "retail_order_items"))


def run_customers_per_city(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customers_per_city(_t(spark, tables, "retail_customers"))


def run_order_size_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return retail.order_size_histogram(_t(spark, tables, "retail_order_items"))


def run_customers_name_suffix(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customers_name_suffix(_t(spark, tables, "retail_customers"))


def run_order_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    return retail.order_date_parts(_t(spark, tables, "retail_orders"))


def run_orders_by_calendar_month(spark: SparkSession, tables: str) -> DataFrame:
    return retail.orders_by_calendar_month(_t(spark, tables, "retail_orders"))


def run_category_price_stats_formatted(spark: SparkSession, tables: str) -> DataFrame:
    return retail.category_price_stats_formatted(_t(spark, tables, "retail_products"),
                                                 _t(spark, tables, "retail_categories"))


def run_order_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return retail.order_status_counts(_t(spark, tables, "retail_orders"))


def run_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return retail.monthly_revenue(_t(spark, tables, "retail_orders"), _t(spark, tables, "retail_order_items"))


def run_customer_lifetime_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customer_lifetime_revenue(_t(spark, tables, "retail_customers"),
                                            _t(spark, tables, "retail_orders"),
                                            _t(spark, tables, "retail_order_items"))


def run_top_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    return retail.top_products_per_category(_t(spark, tables, "retail_categories"),
                                            _t(spark, tables, "retail_products"),
                                            _t(spark, tables, "retail_order_items"))


def run_customers_without_orders(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customers_without_orders(_t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"))


def run_products_never_sold(spark: SparkSession, tables: str) -> DataFrame:
    return retail.products_never_sold(_t(spark, tables, "retail_products"), _t(spark, tables, "retail_order_items"))


def run_late_entered_orders(spark: SparkSession, tables: str) -> DataFrame:
    return retail.late_entered_orders(_t(spark, tables, "retail_orders"))


def run_order_item_subtotal_check(spark: SparkSession, tables: str) -> DataFrame:
    return retail.order_item_subtotal_check(_t(spark, tables, "retail_order_items"))


def run_orphan_order_items(spark: SparkSession, tables: str) -> DataFrame:
    return retail.orphan_order_items(_t(spark, tables, "retail_order_items"), _t(spark, tables, "retail_orders"),
                                     _t(spark, tables, "retail_products"))


def run_approx_customers_per_state(spark: SparkSession, tables: str) -> DataFrame:
    return approximate.approx_customers_per_state(_t(spark, tables, "retail_customers"),
                                                  _t(spark, tables, "retail_orders"))


def run_approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_t(spark, tables, "retail_orders"),
                                                    _t(spark, tables, "retail_order_items"))


# --- retail jobs with a sink -------------------------------------------------

def run_frequent_customers(spark: SparkSession, tables: str) -> DataFrame:
    return exports.frequent_customers(spark, _t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"),
                                      job_output(spark, tables, "frequent_customers"))


def run_monthly_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return exports.monthly_status_counts(spark, _t(spark, tables, "retail_orders"),
                                         job_output(spark, tables, "monthly_status_counts"))


def run_customer_order_counts(spark: SparkSession, tables: str) -> DataFrame:
    return exports.customer_order_counts(spark, _t(spark, tables, "retail_customers"),
                                         _t(spark, tables, "retail_orders"),
                                         job_output(spark, tables, "customer_order_counts"))


def run_top_products_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return exports.top_products_by_revenue(spark, _t(spark, tables, "retail_categories"),
                                           _t(spark, tables, "retail_products"),
                                           _t(spark, tables, "retail_order_items"),
                                           job_output(spark, tables, "top_products_by_revenue"))


def run_large_orders(spark: SparkSession, tables: str) -> DataFrame:
    return exports.large_orders(spark, _t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"),
                                _t(spark, tables, "retail_order_items"), job_output(spark, tables, "large_orders"))


def run_orders_epoch_parquet(spark: SparkSession, tables: str) -> DataFrame:
    return exports.orders_epoch_parquet(spark, _t(spark, tables, "retail_orders"),
                                        job_output(spark, tables, "orders_epoch_parquet"))


def run_order_lines_enriched(spark: SparkSession, tables: str) -> DataFrame:
    return exports.order_lines_enriched(spark, _t(spark, tables, "retail_orders"),
                                        _t(spark, tables, "retail_order_items"),
                                        _t(spark, tables, "retail_customers"),
                                        _t(spark, tables, "retail_products"),
                                        _t(spark, tables, "retail_categories"),
                                        job_output(spark, tables, "order_lines_enriched"))


def run_order_sku_lines_from_items(spark: SparkSession, tables: str) -> DataFrame:
    return exports.order_sku_lines_from_items(spark, _t(spark, tables, "retail_order_items"),
                                              job_output(spark, tables, "order_sku_lines_from_items"))


def run_dedupe_order_items(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "dedupe_order_items")
    result = formats.dedupe_order_items(spark, _t(spark, tables, "retail_order_items"),
                                        _t(spark, tables, "retail_orders"), f"{out}/order_items", f"{out}/orders")
    write_files(result.report.coalesce(1), f"{out}/report", "json", "none")
    return result.order_items


def run_retail_format_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    frames = {name: _t(spark, tables, name) for name in RETAIL}
    return formats.round_trip_tables(spark, frames, job_output(spark, tables, "retail_format_round_trip"))


# --- catalog -----------------------------------------------------------------

def run_replicate_categories(spark: SparkSession, tables: str) -> DataFrame:
    location = job_output(spark, tables, "replicate_categories", "scenario7_db.db")
    return catalog.replicate_categories(_t(spark, tables, "retail_categories"), location=location)


def run_category_names_table(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.category_names_table(_t(spark, tables, "retail_categories"))


def run_partition_categories(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.partition_categories(_t(spark, tables, "retail_categories"))


def run_customers_external_table(spark: SparkSession, tables: str) -> DataFrame:
    path = job_output(spark, tables, "customers_external_table", "files")
    return catalog.customers_external_table(_t(spark, tables, "retail_customers"), "customers_external", path)


def run_categories_hive_table(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.categories_text_table(_t(spark, tables, "retail_categories"), "categories_text")


# --- accounts ----------------------------------------------------------------

def run_accounts_state_summary(spark: SparkSession, tables: str) -> DataFrame:
    return acc.accounts_state_summary(_t(spark, tables, "accounts"))


def run_accounts_by_state_folders(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "accounts_by_state_folders")
    folders = acc.export_accounts_by_state(_t(spark, tables, "accounts"), f"{out}/states", f"{out}/staging",
                                           f"{out}/quarantine")
    return acc.read_exported_states(spark, folders)


# --- order-to-SKU lines ------------------------------------------------------

def _sku_pairs(spark: SparkSession, tables: str, job: str) -> DataFrame:
    parsed = order_skus.explode_order_skus(_t(spark, tables, "order_sku_lines"))
    _quarantine(spark, tables, job, parsed.quarantine)
    return parsed.rows


def run_regroup_order_skus(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "regroup_order_skus", "lines")
    write_text(order_skus.regroup_order_skus(_sku_pairs(spark, tables, "regroup_order_skus")), out, "none")
    return spark.read.text(out).orderBy(F.substring_index("value", " ", 1))


def run_invert_order_skus(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "invert_order_skus", "lines")
    write_text(order_skus.invert_order_skus(_sku_pairs(spark, tables, "invert_order_skus")), out, "none")
    return spark.read.text(out).orderBy(F.substring_index("value", " ", 1))


def run_sku_order_counts(spark: SparkSession, tables: str) -> DataFrame:
    return order_skus.sku_order_counts(order_skus.explode_order_skus(_t(spark, tables, "order_sku_lines")).rows)


def run_sku_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    return order_skus.sku_pair_counts(order_skus.explode_order_skus(_t(spark, tables, "order_sku_lines")).rows)


def run_approx_top_skus(spark: SparkSession, tables: str) -> DataFrame:
    return order_skus.top_skus(order_skus.explode_order_skus(_t(spark, tables, "order_sku_lines")).rows)


# --- device logs -------------------------------------------------------------

def _device_rows(spark: SparkSession, tables: str) -> DataFrame:
    return devices.parse_device_log(_t(spark, tables, "device_log_lines")).rows


def _typed(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_log_typed(_t(spark, tables, "device_log_lines")).rows


def run_search_device_log(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "search_device_log")
    tagged = devices.search_device_log_tagged(_t(spark, tables, "device_log_lines"))
    rows, _ = write_rows_and_quarantine(tagged, ["device_id", "model"], out)
    return rows


def run_lookup_brands(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "lookup_brands")
    columns = ["device_id", "model", "model_code", "brand"]
    tagged = devices.lookup_brands_tagged(_t(spark, tables, "device_log_lines"), _t(spark, tables, "model_brands"))
    rows, _ = write_rows_and_quarantine(tagged, columns, out)
    return rows


def run_model_codes(spark: SparkSession, tables: str) -> DataFrame:
    return devices.model_codes(_t(spark, tables, "model_brands"))


def run_distinct_brands(spark: SparkSession, tables: str) -> DataFrame:
    return devices.distinct_brands(_t(spark, tables, "model_brands"))


def run_device_brand_counts(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_brand_counts(_device_rows(spark, tables), _t(spark, tables, "model_brands"))


def run_unknown_model_codes(spark: SparkSession, tables: str) -> DataFrame:
    return devices.unknown_model_codes(_device_rows(spark, tables), _t(spark, tables, "model_brands"))


def run_device_daily_active(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_daily_active(_typed(spark, tables))


def run_device_metric_stats(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_metric_stats(_typed(spark, tables))


def run_device_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_last_seen(_typed(spark, tables))


def run_device_model_changes(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_model_changes(_typed(spark, tables))


def run_device_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return devices.device_sessions(_typed(spark, tables))


def run_approx_devices_per_model(spark: SparkSession, tables: str) -> DataFrame:
    return devices.approx_devices_per_model(_device_rows(spark, tables))


def run_device_log_typed(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "device_log_typed")
    tagged = devices.device_log_typed_tagged(_t(spark, tables, "device_log_lines"))
    rows, _ = write_rows_and_quarantine(tagged, FIELDS, out)
    return rows


# --- pricing and purchase rhythm ---------------------------------------------

def run_product_price_drift(spark: SparkSession, tables: str) -> DataFrame:
    return retail.product_price_drift(_t(spark, tables, "retail_products"), _t(spark, tables, "retail_order_items"))


def run_customer_order_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customer_order_gaps(_t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"))


def run_category_monthly_share(spark: SparkSession, tables: str) -> DataFrame:
    return retail.category_monthly_share(_t(spark, tables, "retail_categories"), _t(spark, tables, "retail_products"),
                                         _t(spark, tables, "retail_orders"), _t(spark, tables, "retail_order_items"))


# --- activity over time ------------------------------------------------------

def run_accounts_active_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return acc.accounts_active_by_month(_t(spark, tables, "accounts"))


def run_customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customer_cohort_retention(_t(spark, tables, "retail_orders"))


def run_customer_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    return retail.customer_rfm_scores(*(_t(spark, tables, f"retail_{t}") for t in ("customers", "orders", "order_items")))


# --- clean tables, free reports and what is bought together --------------------

def run_retail_clean_tables(spark: SparkSession, tables: str) -> DataFrame:
    out = job_output(spark, tables, "retail_clean_tables")
    result = cleaning.clean_retail_tables(spark, {name: _t(spark, tables, name) for name in RETAIL}, f"{out}/tables")
    write_files(result.report.coalesce(1), f"{out}/report", "json", "none")
    return cleaning.dated_orders(result.tables["retail_orders"])


def run_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    return sales_report.run_report(spark, {name.removeprefix("retail_"): _t(spark, tables, name) for name in RETAIL})


def run_customer_product_suggestions(spark: SparkSession, tables: str, as_of: str = "2014-07-01", n: int = 5) -> DataFrame:
    """Suggestions learned from purchases before ``as_of``; later purchases only go into the report of hit rates."""
    out = job_output(spark, tables, "customer_product_suggestions")
    products = _t(spark, tables, "retail_products")
    write_files(suggestions.purchases(_t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"),
                                      _t(spark, tables, "retail_order_items"), products), f"{out}/purchases", "parquet", "snappy")
    bought = spark.read.parquet(f"{out}/purchases")
    before, later = bought.where(F.col("day") < F.lit(as_of)), bought.where(F.col("day") >= F.lit(as_of))
    write_files(suggestions.suggest_products(before, products, n), f"{out}/suggestions", "parquet", "snappy")
    suggested = spark.read.parquet(f"{out}/suggestions")
    write_files(suggestions.suggestion_hit_rates(suggested, before, later, products), f"{out}/report", "json", "none")
    return suggested


def run_sku_association_rules(spark: SparkSession, tables: str) -> DataFrame:
    return suggestions.sku_association_rules(order_skus.explode_order_skus(_t(spark, tables, "order_sku_lines")).rows)


def run_device_location_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return locations.location_clusters(_typed(spark, tables))


# --- over time, between people and in networks ---------------------------------

def run_item_price_as_of(spark: SparkSession, tables: str) -> DataFrame:
    return prices.item_price_as_of(_t(spark, tables, "retail_orders"), _t(spark, tables, "retail_order_items"))


def run_account_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    """The estimate per state; the test whether states differ goes into a report."""
    out = job_output(spark, tables, "account_lifetimes")
    write_files(lifetimes.account_lifetimes(_t(spark, tables, "accounts")), f"{out}/table", "parquet", "snappy")
    table = spark.read.parquet(f"{out}/table")
    write_files(lifetimes.lifetimes_differ(table), f"{out}/report", "json", "none")
    return table


def run_device_meetings(spark: SparkSession, tables: str) -> DataFrame:
    return meetings.device_meetings(_typed(spark, tables))


def run_rolling_device_reach(spark: SparkSession, tables: str) -> DataFrame:
    folder = job_output(spark, tables, "rolling_device_reach", uuid.uuid4().hex[:12])
    reach.add_to_summaries(_typed(spark, tables), folder)
    return reach.rolling_device_reach(reach.read_summaries(spark, folder))


def run_revenue_breaks(spark: SparkSession, tables: str) -> DataFrame:
    return breaks.revenue_breaks(*(_t(spark, tables, f"retail_{t}") for t in ("orders", "order_items", "products")))


def run_product_network_rank(spark: SparkSession, tables: str) -> DataFrame:
    return network.product_network_rank(_t(spark, tables, "retail_order_items"), _t(spark, tables, "retail_products"))


def run_customer_purchase_paths(spark: SparkSession, tables: str) -> DataFrame:
    return purchase_paths.customer_purchase_paths(purchase_paths.category_purchases(
        *(_t(spark, tables, f"retail_{t}") for t in ("orders", "order_items", "products"))))


def run_shareable_customers(spark: SparkSession, tables: str, secret: str | None = None) -> DataFrame:
    """Without ``secret`` the keys are those of one run only, and nobody can trace them."""
    out = job_output(spark, tables, "shareable_customers")
    shared, orders = sharing.shareable_customers(_t(spark, tables, "retail_customers"), _t(spark, tables, "retail_orders"), secret or secrets.token_hex(32))
    write_files(shared, f"{out}/customers", "parquet", "snappy")
    write_files(orders, f"{out}/orders", "parquet", "snappy")
    return spark.read.parquet(f"{out}/customers")


def run_product_demand_forecast(spark: SparkSession, tables: str, as_of: str = "2014-07-01", days: int = 28) -> DataFrame:
    """The forecast from sales before ``as_of``; later ones only go into the report of errors."""
    out = job_output(spark, tables, "product_demand_forecast")
    products = _t(spark, tables, "retail_products")
    write_files(demand.units_per_period(_t(spark, tables, "retail_orders"), _t(spark, tables, "retail_order_items"), products, dt.date.fromisoformat(as_of), days),
                f"{out}/periods", "parquet", "snappy")
    periods = spark.read.parquet(f"{out}/periods")
    write_files(demand.demand_forecast(periods, products), f"{out}/forecast", "parquet", "snappy")
    forecast = spark.read.parquet(f"{out}/forecast")
    write_files(demand.forecast_errors(forecast, periods), f"{out}/report", "json", "none")
    return forecast
