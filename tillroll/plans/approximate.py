"""Approximate retail statistics: distinct counts by sketch, quantiles by summary.

The groups themselves are always exact; only the statistic inside a group is
estimated, with Spark's HyperLogLog++ (``approx_count_distinct``) and
Greenwald-Khanna (``percentile_approx``) aggregates, which merge partial
states from every task instead of moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_text
from tillroll.plans.retail import item_totals_per_order, orders_once

QUANTILES = [0.5, 0.9, 0.99]


def approx_customers_per_state(customers: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per customer state and order year.

    Copies of an order cannot change a set of customers, so orders are reduced
    to distinct ``(customer, year)`` pairs (map-side) before meeting customers.
    """
    active = (orders.where(F.col("order_customer_id").isNotNull())
              .select(F.col("order_customer_id").alias("customer_id"),
                      F.year(day_of(F.col("order_date"))).alias("year"))
              .distinct())
    return (active.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state", "year")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, order_items: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate median, 90th and 99th percentile of order value per month.

    ``accuracy`` bounds the rank error to ``1 / accuracy`` of the month's orders.
    """
    values = (item_totals_per_order(order_items)
              .join(orders_once(orders, "order_date"), "order_id")
              .select(month_text(day_of(F.col("order_date"))).alias("month"),
                      F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("value")))
    q = F.percentile_approx("value", QUANTILES, accuracy)
    return (values.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
