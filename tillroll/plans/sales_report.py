"""Reports given as SQL text over the five retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sales per order year, department and category, with subtotals. Items are summed
# per order first. An order's sums are numbered, so that each subtotal counts the
# order at its first one and no task keeps order ids. Products come in 16 parts, each
# for a sixteenth of the items, so that a bestseller's items don't meet in one task.
# The deal by order between joins and sums keeps each task's memory to one of them.
SALES_BY_YEAR_AND_CATEGORY = """
WITH items AS (
  SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity, order_item_subtotal
  FROM order_items),
dated AS (
  SELECT DISTINCT order_id, year(try_cast(substr(order_date, 1, 10) AS DATE)) AS order_year FROM orders),
catalogue AS (
  SELECT product_id, product_category_id, explode(sequence(0, 15)) AS part FROM products),
sold AS (
  SELECT /*+ REPARTITION(order_id) */ order_year, category_department_id AS department_id, category_id, order_id, order_item_quantity, order_item_subtotal
  FROM items
  JOIN catalogue ON product_id = order_item_product_id AND part = pmod(hash(order_item_id), 16)
  JOIN categories ON category_id = product_category_id
  JOIN dated ON order_id = order_item_order_id),
per_order AS (
  SELECT order_year, department_id, category_id, order_id,
         sum(order_item_quantity) AS units, sum(CAST(order_item_subtotal AS DECIMAL(28, 10))) AS revenue
  FROM sold GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_year, department_id, category_id) AS in_all,
         rank() OVER (PARTITION BY order_id ORDER BY order_year) AS to_year,
         rank() OVER (PARTITION BY order_id ORDER BY order_year, department_id) AS to_department
  FROM per_order)
SELECT CAST(3 - grouping(order_year) - grouping(department_id) - grouping(category_id) AS INT) AS level,
       order_year, department_id, category_id,
       CASE grouping_id() WHEN 0 THEN count(*) WHEN 1 THEN count_if(in_all = to_department)
                          WHEN 3 THEN count_if(in_all = to_year) ELSE count_if(in_all = 1) END AS orders,
       coalesce(sum(units), 0) AS units, CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS revenue
FROM numbered
GROUP BY ROLLUP (order_year, department_id, category_id)
"""


def run_report(spark: SparkSession, tables: dict[str, DataFrame], sql: str = SALES_BY_YEAR_AND_CATEGORY) -> DataFrame:
    """The rows of the report ``sql``, which may name any of ``tables``.

    The tables are registered as temporary views of the session and stay there
    for further reports; views of the same names are replaced.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)
