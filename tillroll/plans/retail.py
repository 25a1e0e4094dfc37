"""Retail jobs over customers, orders, order items, products and categories.

Conventions shared by every job here:

* Rows of ``retail_orders`` that share an ``order_id`` (and rows of
  ``retail_order_items`` that share an ``order_item_id``) are re-delivered
  copies and count once.
* Money totals are exact decimal sums rounded half up to cents at the end
  (see :mod:`tillroll.functions.money`).
* Filters compare values exactly as stored: case, spaces and nulls matter.
* Order items are aggregated per order or per product before they meet a
  dimension table, so the largest table is shuffled once, already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (day_of, day_of_epoch_millis, epoch_millis, iso_day,
                                      month_bounds_millis, month_text)
from tillroll.functions.money import cents, exact, exact_avg, exact_sum
from tillroll.functions.text import join_fields
from tillroll.operators import (bounded_broadcast, max_of_smaller_ids, number_range, one_row_per_key,
                                sorted_joined, top_n_per_group)

CUSTOMER_COLUMNS = ["customer_id", "customer_fname", "customer_lname", "customer_email",
                    "customer_password", "customer_street", "customer_city", "customer_state",
                    "customer_zipcode"]


# --------------------------------------------------------------------------
# Shared building blocks
# --------------------------------------------------------------------------

def orders_once(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order (copies collapsed), keeping ``order_id`` and ``cols``."""
    return one_row_per_key(orders.select("order_id", *cols), "order_id")


def items_once(items: DataFrame, *cols: str) -> DataFrame:
    """One row per order item (copies collapsed), keeping ``order_item_id`` and ``cols``.

    Copies share their order, so with the order id among ``cols`` the items are
    dealt by it, and per-order totals or joins that follow need no other shuffle.
    """
    kept = items.select("order_item_id", *cols)
    if "order_item_order_id" in cols:
        kept = kept.repartition("order_item_order_id")
    return one_row_per_key(kept, "order_item_id")


def item_totals_per_order(items: DataFrame) -> DataFrame:
    """Per order id with items: ``items`` (count) and ``revenue`` (exact decimal sum, null if all null)."""
    return (items_once(items, "order_item_order_id", "order_item_subtotal")
            .groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("items"), exact_sum("order_item_subtotal").alias("revenue")))


def item_totals_per_product(items: DataFrame, with_orders: bool = False) -> DataFrame:
    """Per product id with items: ``units``, ``revenue`` and optionally distinct ``orders``."""
    aggs = [F.sum("order_item_quantity").alias("units"),
            exact_sum("order_item_subtotal").alias("revenue")]
    if with_orders:
        aggs.append(F.countDistinct("order_item_order_id").alias("orders"))
    return (items_once(items, "order_item_order_id", "order_item_product_id", "order_item_quantity",
                       "order_item_subtotal")
            .groupBy(F.col("order_item_product_id").alias("product_id")).agg(*aggs))


def revenue(total) -> F.Column:
    """Final revenue column: the exact total rounded half up to cents, 0 when there is none."""
    return cents(F.coalesce(total, F.lit(0).cast("decimal(38,10)")))


def _categories_small(categories: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(categories.select(*cols))


# --------------------------------------------------------------------------
# Row filters and renderings
# --------------------------------------------------------------------------

def customer_names_in_state(customers: DataFrame, state: str = "CA") -> DataFrame:
    """``first last`` of every customer whose state equals ``state`` exactly; a null part is left out."""
    return (customers.where(F.col("customer_state") == F.lit(state))
            .select(F.concat_ws(" ", "customer_fname", "customer_lname").alias("value")))


def orders_with_status(orders_epoch: DataFrame, status: str = "COMPLETE") -> DataFrame:
    """Orders in ``status`` with the epoch-millisecond date rendered ``yyyy-MM-dd`` (UTC)."""
    return (orders_epoch.where(F.col("order_status") == F.lit(status))
            .select("order_id", iso_day(day_of_epoch_millis(F.col("order_date"))).alias("order_date"),
                    "order_status"))


def customers_in_city(customers: DataFrame, city: str = "Caguas") -> DataFrame:
    """Customers whose city equals ``city`` exactly, all columns."""
    return customers.where(F.col("customer_city") == F.lit(city)).select(*CUSTOMER_COLUMNS)


def categories_as_delimited(categories: DataFrame, sep: str = "\t") -> DataFrame:
    """Each category as ``id<sep>department<sep>name``; a null field is skipped with its separator."""
    return categories.select(
        join_fields(sep, "category_id", "category_department_id", "category_name").alias("value"))


def products_above_price(products: DataFrame, price: float = 1000.0) -> DataFrame:
    """Products priced strictly above ``price`` (a null price never qualifies)."""
    return products.where(F.col("product_price") > F.lit(float(price)))


def orders_in_year(orders: DataFrame, year: int = 2013) -> DataFrame:
    """Orders whose date falls in calendar ``year``; an unparseable date never matches."""
    return orders.where(F.year(day_of(F.col("order_date"))) == F.lit(int(year)))


def product_price_list(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_price")


def customer_short_names(customers: DataFrame) -> DataFrame:
    """``id<TAB>initial last`` per customer; a null last name leaves the initial alone."""
    initial_last = F.concat_ws(" ", F.substring("customer_fname", 1, 1), F.col("customer_lname"))
    return customers.select(F.concat_ws("\t", F.col("customer_id").cast("string"), initial_last).alias("value"))


def _epoch_month(month: str) -> F.Column:
    start, end = month_bounds_millis(month)
    return (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))


def _date_and_status(df: DataFrame) -> DataFrame:
    return df.select(iso_day(day_of_epoch_millis(F.col("order_date"))).alias("order_date"), "order_status")


def orders_in_month(orders_epoch: DataFrame, status: str = "PENDING", month: str = "2013-07") -> DataFrame:
    """Orders with exactly ``status`` **and** a date in ``month`` (``yyyy-MM``)."""
    return _date_and_status(orders_epoch.where((F.col("order_status") == F.lit(status)) & _epoch_month(month)))


def orders_status_or_month(orders_epoch: DataFrame, status: str = "PENDING",
                           month: str = "2013-07") -> DataFrame:
    """Orders with exactly ``status`` **or** a date in ``month`` (or both)."""
    keep = (F.col("order_status") == F.lit(status)) | _epoch_month(month)
    return _date_and_status(orders_epoch.where(F.coalesce(keep, F.lit(False))))


def customers_named_like(customers: DataFrame, pattern: str = "Rich%") -> DataFrame:
    """Customers whose first name matches the case-sensitive SQL LIKE ``pattern``."""
    return customers.where(F.col("customer_fname").like(pattern)).select(*CUSTOMER_COLUMNS)


def customers_name_suffix(customers: DataFrame, pattern: str = "%Rich") -> DataFrame:
    """Customers whose first name ends as ``pattern`` says (case-sensitive LIKE)."""
    return customers_named_like(customers, pattern)


def order_date_parts(orders: DataFrame) -> DataFrame:
    """Year, month and day numbers of every order row's date (nulls when it does not parse)."""
    day = day_of(F.col("order_date"))
    return orders.select("order_id", F.year(day).alias("year"), F.month(day).alias("month"),
                         F.dayofmonth(day).alias("day"))


def orders_epoch(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date`` as epoch milliseconds of the stored date-time read as UTC."""
    return orders.select("order_id", epoch_millis(F.col("order_date")).alias("order_date"),
                         "order_customer_id", "order_status")


# --------------------------------------------------------------------------
# Aggregations
# --------------------------------------------------------------------------

def customer_counts_by_state(customers: DataFrame, pattern: str = "M%") -> DataFrame:
    """Customers per state (as stored) among those whose first name matches ``pattern``."""
    return (customers.where(F.col("customer_fname").like(pattern))
            .groupBy("customer_state").agg(F.count(F.lit(1)).alias("count")))


def customers_per_city(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("customers"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(F.countDistinct("order_id").alias("count"))


def orders_by_calendar_month(orders: DataFrame) -> DataFrame:
    month = F.month(day_of(F.col("order_date")))
    return (orders.select(month.alias("month"), "order_id").where(F.col("month").isNotNull())
            .groupBy("month").agg(F.countDistinct("order_id").alias("count")))


def monthly_status_counts(orders: DataFrame, status: str = "SUSPECTED_FRAUD") -> DataFrame:
    """Orders in ``status`` per ``yyyy-MM`` month, newest month first."""
    return (orders.where(F.col("order_status") == F.lit(status))
            .select(month_text(day_of(F.col("order_date"))).alias("order_date"), "order_id")
            .where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.countDistinct("order_id").alias("count"))
            .orderBy(F.desc("order_date")))


def frequent_customers(customers: DataFrame, orders: DataFrame, pattern: str = "M%",
                       more_than: int = 5) -> DataFrame:
    """Matching customers with more than ``more_than`` orders (any status), busiest first.

    Counting happens per customer id before the join, so namesakes stay apart
    and only one row per customer meets the customer table.
    """
    counts = (orders.where(F.col("order_customer_id").isNotNull())
              .groupBy("order_customer_id").agg(F.countDistinct("order_id").alias("count"))
              .where(F.col("count") > F.lit(int(more_than))))
    named = customers.where(F.col("customer_fname").like(pattern)).select(
        "customer_id", "customer_fname", "customer_lname")
    return (named.join(counts, named.customer_id == counts.order_customer_id)
            .orderBy(F.desc("count"), F.asc("customer_id"))
            .select("customer_fname", "customer_lname", "count"))


def pipe_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """All columns joined by ``sep`` into one text line; a null part is skipped with its separator.

    Doubles hold money here and are written with two decimals, never an exponent.
    """
    plain = df.select(*[F.col(c).cast("decimal(38,2)").alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    return plain.select(join_fields(sep, *df.columns).alias("value"))


def category_price_stats(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Max, min and exact mean product price per category id, rounded half up to cents."""
    cats = _categories_small(categories, "category_id", "category_name")
    return (products.select("product_category_id", "product_price")
            .join(cats, F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_id", "category_name")
            .agg(F.max("product_price").alias("mx"), F.min("product_price").alias("mn"),
                 exact_avg("product_price").alias("av"))
            .select("category_name", cents(F.col("mx")).alias("max_price"),
                    cents(F.col("mn")).alias("min_price"), cents(F.col("av")).alias("avg_price")))


def category_price_stats_formatted(products: DataFrame, categories: DataFrame) -> DataFrame:
    """As :func:`category_price_stats`, rendered ``1,234.50`` (two decimals, half to even)."""
    cats = _categories_small(categories, "category_id", "category_name")
    return (products.select("product_category_id", "product_price")
            .join(cats, F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_id", "category_name")
            .agg(F.max(exact("product_price")).alias("mx"), F.min(exact("product_price")).alias("mn"),
                 exact_avg("product_price").alias("av"))
            .select("category_name", F.format_number("mx", 2).alias("max_price"),
                    F.format_number("mn", 2).alias("min_price"), F.format_number("av", 2).alias("avg_price")))


def customer_order_counts(customers: DataFrame, orders: DataFrame, year: int = 2014,
                          status: str = "COMPLETE") -> DataFrame:
    """Orders with ``status`` in ``year`` per existing customer, most first, then by id."""
    counts = (orders.where((F.col("order_status") == F.lit(status))
                           & (F.year(day_of(F.col("order_date"))) == F.lit(int(year))))
              .groupBy("order_customer_id").agg(F.countDistinct("order_id").alias("orders_count")))
    names = customers.select("customer_id", "customer_fname", "customer_lname")
    return (names.join(counts, names.customer_id == counts.order_customer_id)
            .orderBy(F.desc("orders_count"), F.asc("customer_id"))
            .select("customer_fname", "customer_lname", "orders_count"))


def top_products_by_revenue(categories: DataFrame, products: DataFrame, order_items: DataFrame,
                            category: str = "Accessories", n: int = 5) -> DataFrame:
    """Top ``n`` products by revenue over every category id named ``category``.

    The few matching products are measured and broadcast, and order items are
    semi-joined to them before the copy removal, so only the items of those
    products are shuffled.
    """
    cats = bounded_broadcast(categories.where(F.col("category_name") == F.lit(category))
                             .select("category_id", "category_name"))
    chosen = bounded_broadcast(
        products.join(cats, F.col("product_category_id") == F.col("category_id"))
        .select("product_id", "product_name", "category_name"))
    items = order_items.join(chosen.select(F.col("product_id").alias("order_item_product_id")),
                             "order_item_product_id", "left_semi")
    totals = item_totals_per_product(items)
    return (totals.join(chosen, "product_id")
            .select("product_id", "category_name", "product_name", revenue(F.col("revenue")).alias("product_revenue"))
            .orderBy(F.desc("product_revenue"), F.asc("product_id")).limit(int(n))
            .select("category_name", "product_name", "product_revenue"))


def top_products_per_category(categories: DataFrame, products: DataFrame, order_items: DataFrame,
                              n: int = 5) -> DataFrame:
    """The ``n`` best products by revenue in every category, ranked 1..n."""
    cats = _categories_small(categories, "category_id", "category_name")
    ranked = (item_totals_per_product(order_items)
              .join(products.select("product_id", "product_name", "product_category_id"), "product_id")
              .join(cats, F.col("product_category_id") == F.col("category_id"))
              .select("category_id", "category_name", "product_id", "product_name",
                      revenue(F.col("revenue")).alias("product_revenue")))
    return top_n_per_group(ranked, ["category_id"], [F.desc("product_revenue"), F.asc("product_id")], int(n)) \
        .select("category_id", "category_name", "rank", "product_id", "product_name", "product_revenue")


def large_orders(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                 status: str = "COMPLETE", more_than: float = 500) -> DataFrame:
    """One row per order in ``status`` of an existing customer whose exact item total exceeds ``more_than``."""
    totals = item_totals_per_order(order_items).where(F.col("revenue") > F.lit(more_than).cast("decimal(38,10)"))
    chosen = orders_once(orders.where(F.col("order_status") == F.lit(status)), "order_customer_id")
    names = customers.select("customer_id", "customer_fname", "customer_lname")
    return (totals.join(chosen, "order_id")
            .join(names, F.col("order_customer_id") == F.col("customer_id"))
            .select("customer_fname", "customer_lname", cents(F.col("revenue")).alias("order_revenue")))


def department_revenue(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    cats = _categories_small(categories, "category_id", "category_department_id")
    return (item_totals_per_product(order_items)
            .join(products.select("product_id", "product_category_id"), "product_id")
            .join(cats, F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_department_id")
            .agg(F.countDistinct("category_id").alias("categories"), F.sum("units").alias("units"),
                 F.sum("revenue").alias("revenue"))
            .select("category_department_id", "categories", "units", revenue(F.col("revenue")).alias("revenue")))


def category_revenue(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    cats = _categories_small(categories, "category_id", "category_name")
    return (item_totals_per_product(order_items)
            .join(products.select("product_id", "product_category_id"), "product_id")
            .join(cats, F.col("product_category_id") == F.col("category_id"))
            .groupBy("category_id", "category_name")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
            .select("category_id", "category_name", "units", revenue(F.col("revenue")).alias("revenue")))


def product_units_sold(order_items: DataFrame) -> DataFrame:
    return (item_totals_per_product(order_items, with_orders=True)
            .select("product_id", "units", "orders", revenue(F.col("revenue")).alias("revenue")))


def state_revenue(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Customers with orders, orders and item revenue per customer state.

    Orders are reduced to one row per customer before the customer table is
    joined, so the join sees customers, not orders.
    """
    per_customer = (orders_once(orders, "order_customer_id")
                    .join(item_totals_per_order(order_items), "order_id", "left")
                    .groupBy("order_customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    return (per_customer.join(customers.select("customer_id", "customer_state"),
                              F.col("order_customer_id") == F.col("customer_id"))
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                 F.sum("revenue").alias("revenue"))
            .select("customer_state", "customers", "orders", revenue(F.col("revenue")).alias("revenue")))


def monthly_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, their items and item revenue per ``yyyy-MM`` month and stored status (orders without items count)."""
    per_order = (orders_once(orders, "order_date", "order_status")
                 .join(item_totals_per_order(order_items), "order_id", "left"))
    return (per_order.groupBy(month_text(day_of(F.col("order_date"))).alias("month"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
                 F.sum("revenue").alias("revenue"))
            .select("month", "order_status", "orders", F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                    revenue(F.col("revenue")).alias("revenue")))


def customer_lifetime_revenue(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    known = customers.select(F.col("customer_id").alias("order_customer_id"))
    per_order = (orders_once(orders, "order_customer_id", "order_date")
                 .join(known, "order_customer_id", "left_semi")
                 .join(item_totals_per_order(order_items), "order_id", "left"))
    day = day_of(F.col("order_date"))
    return (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("revenue").alias("revenue"),
                 F.min(day).alias("first"), F.max(day).alias("last"))
            .select("customer_id", "orders_count", revenue(F.col("revenue")).alias("revenue"),
                    iso_day(F.col("first")).alias("first_order_date"),
                    iso_day(F.col("last")).alias("last_order_date")))


def order_size_histogram(order_items: DataFrame) -> DataFrame:
    per_order = (order_items.groupBy("order_item_order_id")
                 .agg(F.countDistinct("order_item_id").alias("items_per_order")))
    return per_order.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    ordering = orders.select(F.col("order_customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()).distinct()
    return (customers.join(ordering, "customer_id", "left_anti")
            .select("customer_id", "customer_fname", "customer_lname", "customer_state"))


def products_never_sold(products: DataFrame, order_items: DataFrame) -> DataFrame:
    sold = order_items.select(F.col("order_item_product_id").alias("product_id")).distinct()
    return (products.join(sold, "product_id", "left_anti")
            .select("product_id", "product_name", "product_category_id", "product_price"))


def late_entered_orders(orders: DataFrame) -> DataFrame:
    """Orders dated strictly before the latest date among all orders with a smaller id."""
    dated = orders_once(orders, "order_date").select("order_id", day_of(F.col("order_date")).alias("day"))
    with_prev = max_of_smaller_ids(dated, "order_id", "day", "prev_day")
    return (with_prev.where(F.col("day") < F.col("prev_day"))
            .select("order_id", iso_day(F.col("day")).alias("order_date"),
                    F.datediff("prev_day", "day").alias("days_back")))


# --------------------------------------------------------------------------
# Data quality
# --------------------------------------------------------------------------

def order_item_subtotal_check(order_items: DataFrame) -> DataFrame:
    """Items whose subtotal is null or more than half a cent from quantity × unit price (in cents)."""
    items = items_once(order_items, "order_item_order_id", "order_item_quantity",
                       "order_item_product_price", "order_item_subtotal")
    expected = F.round(exact("order_item_product_price") * F.col("order_item_quantity"), 2)
    off = F.abs(exact("order_item_subtotal") - expected) > F.lit(0.005).cast("decimal(10,4)")
    return (items.where(F.col("order_item_subtotal").isNull() | off)
            .select("order_item_id", "order_item_order_id", "order_item_quantity",
                    "order_item_product_price", "order_item_subtotal",
                    expected.cast("double").alias("expected_subtotal")))


def orphan_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose order or product does not exist, with one flag per missing reference."""
    items = items_once(order_items, "order_item_order_id", "order_item_product_id")
    order_ids = (orders.select(F.col("order_id").alias("order_item_order_id")).distinct()
                 .withColumn("_order_found", F.lit(True)))
    product_ids = bounded_broadcast(products.select(F.col("product_id").alias("order_item_product_id"))
                                    .distinct().withColumn("_product_found", F.lit(True)))
    return (items.join(order_ids, "order_item_order_id", "left")
            .join(product_ids, "order_item_product_id", "left")
            .select("order_item_id", "order_item_order_id", "order_item_product_id",
                    F.col("_order_found").isNull().alias("missing_order"),
                    F.col("_product_found").isNull().alias("missing_product"))
            .where(F.col("missing_order") | F.col("missing_product")))


def order_sku_lines_from_items(order_items: DataFrame) -> DataFrame:
    """Each order's items as ``<order id> sku<product>:sku<product>...`` in item id order."""
    items = items_once(order_items, "order_item_order_id", "order_item_product_id").withColumn(
        "sku", F.concat(F.lit("sku"), F.col("order_item_product_id").cast("string")))
    lists = sorted_joined(items, "order_item_order_id", "sku", ":", "skus", order="order_item_id",
                          bucket=number_range("order_item_id", 1024))
    return lists.select(F.col("order_item_order_id").alias("order_id"),
                        F.concat_ws(" ", F.col("order_item_order_id").cast("string"), "skus").alias("value"))


def order_lines_enriched(orders: DataFrame, order_items: DataFrame, customers: DataFrame,
                         products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every distinct item of an existing order with its order, customer, product and category.

    Customer, product and category columns (their ids included) are null when
    the referenced row does not exist; an item is never dropped for that.
    """
    items = items_once(order_items, "order_item_order_id", "order_item_product_id", "order_item_quantity",
                       "order_item_product_price", "order_item_subtotal")
    # Customers meet orders (one row per order) before orders meet the larger item table,
    # so item-level rows are shuffled by order id only, unless products outgrow a broadcast.
    custs = customers.select(F.col("customer_id").alias("_customer_ref"), "customer_id", "customer_state")
    head = (orders_once(orders, "order_date", "order_customer_id", "order_status")
            .select(F.col("order_id").alias("order_item_order_id"), day_of(F.col("order_date")).alias("order_date"),
                    "order_status", F.col("order_customer_id").alias("_customer_ref"))
            .join(custs, "_customer_ref", "left"))
    cats = _categories_small(categories, "category_id", "category_name")
    prods = bounded_broadcast(products.select("product_id", "product_name", F.col("product_category_id").alias("_category_ref")))
    return (items.join(head, "order_item_order_id")
            .join(prods, F.col("order_item_product_id") == F.col("product_id"), "left")
            .join(cats, F.col("_category_ref") == F.col("category_id"), "left")
            .select("order_item_id", F.col("order_item_order_id").alias("order_id"), "order_date",
                    month_text(F.col("order_date")).alias("order_month"), "order_status",
                    "customer_id", "customer_state", "product_id", "product_name",
                    "category_id", "category_name",
                    F.col("order_item_quantity").alias("quantity"),
                    F.col("order_item_product_price").alias("product_price"),
                    F.col("order_item_subtotal").alias("subtotal")))


# --------------------------------------------------------------------------
# Pricing and purchase rhythm
# --------------------------------------------------------------------------

def product_price_drift(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per catalogue product with items: how many items sold at a unit price other than today's price.

    One row per product_id of ``products`` with a non-null price and at least
    one (distinct) order item: items, drifted_items (unit price differs from
    the product's current price) and max_abs_difference (largest absolute
    difference, exact, rounded half up to cents; 0 when none differ).
    Items are counted per product and unit price first, so a product that sells
    in every order meets its price in a few rows.
    """
    prices = bounded_broadcast(products.where(F.col("product_price").isNotNull())
                               .select(F.col("product_id").alias("order_item_product_id"), "product_price"))
    items = (items_once(order_items, "order_item_product_id", "order_item_product_price")
             .groupBy("order_item_product_id", "order_item_product_price").agg(F.count(F.lit(1)).alias("n")))
    diff = F.abs(exact("order_item_product_price") - exact("product_price"))
    return (items.join(prices, "order_item_product_id")
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum("n").alias("items"),
                 F.sum(F.when(diff != 0, F.col("n")).otherwise(0)).alias("drifted_items"),
                 F.max(diff).alias("_max"))
            .select("product_id", "items", "drifted_items", cents(F.col("_max")).alias("max_abs_difference")))


def customer_order_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchase rhythm per existing customer: days between consecutive distinct order days.

    One row per customer_id of ``customers`` with at least one dated order:
    orders (distinct orders), order_days (distinct order dates), first and last
    order date (``yyyy-MM-dd``), max_gap_days (longest wait between two
    consecutive order days; null with a single day) and avg_gap_days (mean wait,
    null with a single day). The window runs over distinct order days of one
    customer, at most one row per calendar day, so a customer with a huge share
    of all orders still gives a small window.
    """
    known = customers.select(F.col("customer_id").alias("order_customer_id"))
    dated = (orders.select("order_customer_id", "order_id", day_of(F.col("order_date")).alias("day"))
             .where(F.col("day").isNotNull())
             .join(known, "order_customer_id", "left_semi"))
    per_day = dated.groupBy("order_customer_id", "day").agg(F.countDistinct("order_id").alias("n"))
    previous = F.lag("day").over(Window.partitionBy("order_customer_id").orderBy("day"))
    gaps = per_day.withColumn("gap", F.datediff(F.col("day"), previous))
    return (gaps.groupBy(F.col("order_customer_id").alias("customer_id"))
            .agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("order_days"),
                 F.min("day").alias("_first"), F.max("day").alias("_last"), F.max("gap").alias("max_gap_days"))
            .select("customer_id", "orders", "order_days",
                    iso_day(F.col("_first")).alias("first_order_date"),
                    iso_day(F.col("_last")).alias("last_order_date"),
                    "max_gap_days",
                    F.when(F.col("order_days") > 1,
                           F.datediff("_last", "_first") / (F.col("order_days") - 1)).alias("avg_gap_days")))


def category_monthly_share(categories: DataFrame, products: DataFrame, orders: DataFrame,
                           order_items: DataFrame) -> DataFrame:
    """Each category's share of a month's item revenue, to follow the category mix over time.

    One row per ``yyyy-MM`` month of the order date and category_id with
    items: category_name, revenue (exact, half up to cents) and share, the
    category's exact revenue divided by the month's exact revenue over all
    categories (null when the month's revenue is 0). Items count once, need an
    existing order, product and category, and any order status counts.
    Items are reduced per product and month (inside each task first) before
    they meet products; the share window runs per month over at most one row
    per category.
    """
    cats = _categories_small(categories, "category_id", "category_name")
    months = orders_once(orders, "order_date").select(
        "order_id", month_text(day_of(F.col("order_date"))).alias("month"))
    items = items_once(order_items, "order_item_order_id", "order_item_product_id", "order_item_subtotal")
    per_product_month = (items.join(months, F.col("order_item_order_id") == F.col("order_id"))
                         .groupBy("month", F.col("order_item_product_id").alias("product_id"))
                         .agg(exact_sum("order_item_subtotal").alias("revenue")))
    per_category = (per_product_month
                    .join(products.select("product_id", "product_category_id"), "product_id")
                    .join(cats, F.col("product_category_id") == F.col("category_id"))
                    .groupBy("month", "category_id", "category_name")
                    .agg(F.sum("revenue").alias("revenue")))
    exact_revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,10)"))
    month_total = F.sum(exact_revenue).over(Window.partitionBy("month"))
    return per_category.select(
        "month", "category_id", "category_name", revenue(F.col("revenue")).alias("revenue"),
        F.when(month_total != 0, exact_revenue.cast("double") / month_total.cast("double")).alias("share"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month.

    Orders become one row per customer and month before a customer's first
    month is looked up, so no customer has more rows than there are months.
    """
    day = day_of(F.col("order_date"))
    months = (orders.where(F.col("order_customer_id").isNotNull())
              .select("order_customer_id", F.trunc(day, "month").alias("month")).where(F.col("month").isNotNull()).distinct())
    first = F.min("month").over(Window.partitionBy("order_customer_id"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    active = (months.withColumn("first", first)
              .groupBy("first", (number("month") - number("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.select(month_text(F.col("first")).alias("cohort_month"), "months_later", size.alias("cohort_size"), "active",
                         (F.col("active") / size).alias("share"))


def _fifths(rows: DataFrame, value: str, out: str, coarse: int) -> DataFrame:
    """Add ``out``: 1 plus the whole part of five times the share of rows with a smaller ``value``.

    Rows are counted per value; the counts are summed up inside groups of
    ``coarse`` neighbouring values and over the groups, never over all rows.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("group", F.floor(F.col(value) / coarse))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy("group").agg(F.sum("n").alias("n")).select(
        "group", F.coalesce(F.sum("n").over(before(Window.orderBy("group"))), F.lit(0)).alias("lower"), F.sum("n").over(Window.partitionBy()).alias("total"))
    inside = F.coalesce(F.sum("n").over(before(Window.partitionBy("group").orderBy(value))), F.lit(0))
    scores = counts.withColumn("inside", inside).join(groups, "group").select(
        value, (1 + F.expr("5 * (lower + inside) div total")).cast("int").alias(out))
    return rows.join(scores, value)


def customer_rfm_scores(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much every ordering customer bought.

    A customer whose orders have no valid date counts as the least recent.
    """
    dated = orders_once(orders, "order_customer_id", "order_date").withColumn("day", day_of(F.col("order_date")))
    latest = F.lit(dated.agg(F.max("day")).first()[0]).cast("date")
    per_customer = (dated.join(item_totals_per_order(order_items), "order_id", "left")
                    .where(F.col("order_customer_id").isNotNull())
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.max("day").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("total"))
                    .join(customers.select("customer_id"), "customer_id", "left_semi"))
    rows = per_customer.select(
        "customer_id", F.datediff(latest, "last").alias("days_since"), "orders", revenue(F.col("total")).alias("revenue"))
    rows = rows.withColumn("_recent", F.coalesce(-F.col("days_since"), F.lit(-(1 << 31) + 1))).withColumn("_cents", F.round(F.col("revenue") * 100).cast("long"))
    for value, out, coarse in (("_recent", "recency_score", 1000), ("orders", "frequency_score", 1000), ("_cents", "revenue_score", 10_000)):
        rows = _fifths(rows, value, out, coarse)
    return rows.select("customer_id", "days_since", "orders", "revenue", "recency_score", "frequency_score", "revenue_score")
