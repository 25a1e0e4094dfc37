"""Customers and their orders in a form that can be handed to outsiders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import bounded_broadcast
from tillroll.plans.retail import orders_once

PLACE = ["customer_state", "customer_city", "customer_zipcode"]


def secret_key(secret: str, value: Column) -> Column:
    """A text that stands for ``value``; only who knows ``secret`` can tell for which."""
    inside = F.sha2(F.concat(F.lit(f"{secret}/inner/"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}/outer/"), inside), 256)


def shareable_places(customers: DataFrame, k: int) -> DataFrame:
    """How much of each place may be told (``kept``, 3 to 0 columns) so that ``k`` customers share it; places to leave out are missing."""
    places = customers.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n")).withColumn("kept", F.when(F.col("n") >= k, 3))
    for columns in (2, 1):
        # Customers of places that are still too small, by the columns that could remain. One row a place, so these groups are small.
        left = F.sum(F.when(F.col("kept").isNull(), F.col("n"))).over(Window.partitionBy(*PLACE[:columns]))
        places = places.withColumn("kept", F.when(F.col("kept").isNull() & (left >= k), columns).otherwise(F.col("kept")))
    rest = places.where(F.col("kept").isNull()).agg(F.sum("n")).first()[0] or 0
    return places.select(*PLACE, F.coalesce("kept", F.lit(0 if rest >= k else None)).alias("kept")).where(F.col("kept").isNotNull())


def shareable_customers(customers: DataFrame, orders: DataFrame, secret: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Customers whose place is told only as closely as at least ``k`` of them share it, and these customers' orders.

    Small postcodes are told by city, small cities by state, and small states not at
    all; if fewer than ``k`` customers are left then, they are left out. Customers:
    customer_key, the three columns of the place, kept (how many are told) and orders.
    Orders: order_id, order_date, order_status, customer_key. Names, addresses, email
    and password appear in neither.
    """
    places = bounded_broadcast(shareable_places(customers, k)).select(F.struct("*").alias("place"))
    same = [F.col(c).eqNullSafe(F.col(f"place.{c}")) for c in PLACE]
    shared = customers.select("customer_id", *PLACE).join(places, same[0] & same[1] & same[2])
    once = orders_once(orders, "order_customer_id", "order_date", "order_status").withColumnRenamed("order_customer_id", "customer_id")
    counts = once.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    key = secret_key(secret, F.col("customer_id")).alias("customer_key")
    told = [F.when(F.col("place.kept") > i, F.col(c)).alias(c) for i, c in enumerate(PLACE)]
    return (shared.join(counts, "customer_id", "left").select(key, *told, F.col("place.kept").alias("kept"), F.coalesce("orders", F.lit(0).cast("long")).alias("orders")),
            once.join(shared.select("customer_id"), "customer_id", "left_semi").select("order_id", "order_date", "order_status", key))
