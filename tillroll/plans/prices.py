"""Prices that items sold at, followed from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.plans.retail import items_once, orders_once


def dated_items(orders: DataFrame, items: DataFrame, *cols: str) -> DataFrame:
    """Items whose order exists, once each, with ``cols`` and the order's day as ``order_date``."""
    days = orders_once(orders, "order_date").select(F.col("order_id").alias("order_item_order_id"), day_of(F.col("order_date")).alias("order_date"))
    return items_once(items, "order_item_order_id", *cols).join(days, "order_item_order_id")


def item_price_as_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every item with the price at which its product last sold on an earlier day.

    If a product sold several times on that day, the item with the greatest id
    gives the price. Date and price are null for a product's first day, and for
    items whose order has no valid date.

    Sales are first reduced to one row per product and day, and these rows know
    their predecessor. So a product that sells all the time needs no longer window
    than it has days, and its items are dealt by day.
    """
    sold = dated_items(orders, items, "order_item_product_id", "order_item_product_price").select(
        "order_item_id", F.col("order_item_product_id").alias("product_id"), "order_date", F.col("order_item_product_price").alias("price"))
    daily = sold.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(F.max_by("price", "order_item_id").alias("last_price"))
    days = Window.partitionBy("product_id").orderBy("order_date")
    before = daily.select("product_id", "order_date", F.lag("order_date").over(days).alias("previous_date"), F.lag("last_price").over(days).alias("previous_price"))
    return sold.join(before, ["product_id", "order_date"], "left").select(
        "order_item_id", "product_id", "order_date", "price", "previous_date", "previous_price")
