"""Spark SQL forms of retail jobs.

Teams often keep a job as SQL text. These functions are the SQL twins of
jobs in :mod:`tillroll.plans.retail`: DataFrames are passed to ``spark.sql`` as
named relations (or registered as temporary views), values as named parameter
markers, and Catalyst plans both forms the same way. Tests assert that each
twin returns the same rows as its DataFrame form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_NAMES_IN_STATE = """
SELECT concat_ws(' ', customer_fname, customer_lname) AS value
FROM {customers}
WHERE customer_state = :state
"""

CUSTOMER_COUNTS_BY_STATE = """
SELECT customer_state, count(1) AS count
FROM {customers}
WHERE customer_fname LIKE :pattern
GROUP BY customer_state
"""

FREQUENT_CUSTOMERS = """
SELECT c.customer_fname, c.customer_lname, count(DISTINCT o.order_id) AS count
FROM {customers} c JOIN {orders} o ON o.order_customer_id = c.customer_id
WHERE c.customer_fname LIKE :pattern
GROUP BY c.customer_id, c.customer_fname, c.customer_lname
HAVING count(DISTINCT o.order_id) > :more_than
ORDER BY count DESC, c.customer_id
"""

# Three views joined by their shared column names, as the views are built to allow.
TOP_PRODUCTS_BY_REVENUE = """
WITH revenue AS (
  SELECT product_id, round(sum(CAST(order_item_subtotal AS DECIMAL(28,10))), 2) AS rounded
  FROM (SELECT DISTINCT order_item_id, order_item_product_id AS product_id, order_item_subtotal FROM {items})
  GROUP BY product_id)
SELECT category_name, product_name, CAST(coalesce(rounded, 0) AS DOUBLE) AS product_revenue
FROM revenue NATURAL JOIN {products} NATURAL JOIN {categories}
WHERE category_name = :category
ORDER BY product_revenue DESC, product_id
LIMIT {n}
"""


def customer_names_in_state(spark: SparkSession, customers: DataFrame, state: str = "CA") -> DataFrame:
    return spark.sql(CUSTOMER_NAMES_IN_STATE, args={"state": state}, customers=customers)


def customer_counts_by_state(spark: SparkSession, customers: DataFrame, pattern: str = "M%") -> DataFrame:
    return spark.sql(CUSTOMER_COUNTS_BY_STATE, args={"pattern": pattern}, customers=customers)


def frequent_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame, pattern: str = "M%",
                       more_than: int = 5) -> DataFrame:
    return spark.sql(FREQUENT_CUSTOMERS, args={"pattern": pattern, "more_than": int(more_than)},
                     customers=customers, orders=orders)


def top_products_by_revenue(spark: SparkSession, categories: DataFrame, products: DataFrame,
                            order_items: DataFrame, category: str = "Accessories", n: int = 5) -> DataFrame:
    """Top products over categories of one name; the inputs are registered as temporary views."""
    suffix = uuid.uuid4().hex[:8]
    views = {"items": f"items_{suffix}", "products": f"products_{suffix}", "categories": f"categories_{suffix}"}
    order_items.createOrReplaceTempView(views["items"])
    products.selectExpr("product_id", "product_category_id AS category_id", "product_name") \
        .createOrReplaceTempView(views["products"])
    categories.selectExpr("category_id", "category_name").createOrReplaceTempView(views["categories"])
    try:
        # The query is analyzed right away, so the views may go once it is built.
        return spark.sql(TOP_PRODUCTS_BY_REVENUE.format(n=int(n), **views), args={"category": category})
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def customer_short_names(customers: DataFrame) -> DataFrame:
    """``id<TAB>initial last`` lines written as one SQL expression."""
    return customers.selectExpr(
        "concat_ws('\\t', CAST(customer_id AS STRING), concat_ws(' ', substr(customer_fname, 1, 1), customer_lname))"
        " AS value")
