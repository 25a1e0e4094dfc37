"""What customers may buy next, and which SKUs are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.operators import bounded_broadcast, top_n_per_group
from tillroll.plans.order_skus import listed_skus
from tillroll.plans.retail import items_once, orders_once
from tillroll.session import work_dir

# Weight, in products, of everybody's taste in categories against a customer's own.
SHARED_TASTE = 10

# Orders whose SKU sets one task counts at a time.
BASKETS_PER_TASK = 250_000


def purchases(customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """First day on which each customer bought each product; every reference must exist."""
    dated = (orders_once(orders, "order_customer_id", "order_date")
             .select(F.col("order_id").alias("order_item_order_id"), F.col("order_customer_id").alias("customer_id"),
                     day_of(F.col("order_date")).alias("day"))
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return (items_once(order_items, "order_item_order_id", "order_item_product_id")
            .join(dated, "order_item_order_id").withColumnRenamed("order_item_product_id", "product_id")
            .join(products.select("product_id"), "product_id", "left_semi")
            .groupBy("customer_id", "product_id").agg(F.min("day").alias("day")))


def suggest_products(bought: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that suit each customer of ``bought`` best and are not among those they bought.

    The score estimates how likely a customer's next product is this one: the
    customer's share of products in its category, drawn towards everybody's by
    ``SHARED_TASTE``, times the product's share of its category's buyers. In a
    category that is new to a customer only the general popularity counts. So
    the best products overall and those of the customer's own categories, each
    list longer by what the customer already has, hold the answer, and no
    customer meets the whole catalogue.
    """
    category = F.coalesce("product_category_id", F.lit(-1)).alias("category")
    shelf = products.groupBy("product_id").agg(F.min("product_category_id").alias("product_category_id")).select("product_id", category)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    best_first = [F.desc("buyers"), F.asc("product_id")]
    ranked = (shelf.join(buyers, "product_id", "left").fillna(0, ["buyers"])
              .withColumn("place", F.row_number().over(Window.partitionBy("category").orderBy(*best_first)))
              .withColumn("category_buyers", F.sum("buyers").over(Window.partitionBy("category"))))

    own = (bought.join(shelf, "product_id").groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("own")))
    total = own.groupBy("customer_id").agg(F.sum("own").alias("total"))
    longest, everything = total.agg(F.max("total"), F.sum("total")).first()
    top = (ranked.orderBy(*best_first).limit(n + (longest or 0))
           .withColumn("place", F.row_number().over(Window.orderBy(*best_first))))

    places = lambda count: F.explode(F.sequence(F.lit(1), (F.col(count) + n).cast("int"))).alias("place")
    overall = total.select("customer_id", places("total")).join(bounded_broadcast(top.select("place", "product_id")), "place").select("customer_id", "product_id")
    familiar = own.select("customer_id", "category", places("own")).join(ranked, ["category", "place"]).select("customer_id", "product_id")
    fresh = overall.union(familiar).distinct().join(bought, ["customer_id", "product_id"], "left_anti")

    shared = SHARED_TASTE * F.col("category_buyers") / F.lit(everything or 1)
    taste = (F.coalesce("own", F.lit(0)) + shared) / (F.col("total") + SHARED_TASTE)
    scored = (fresh.join(ranked.drop("place"), "product_id").join(total, "customer_id")
              .join(own, ["customer_id", "category"], "left")
              .select("customer_id", "product_id",
                      F.when(F.col("buyers") > 0, taste * F.col("buyers") / F.col("category_buyers")).otherwise(0.0).alias("score")))
    return (top_n_per_group(scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], n)
            .select("customer_id", "rank", "product_id", "score"))


def suggestion_hit_rates(suggested: DataFrame, before: DataFrame, later: DataFrame, products: DataFrame) -> DataFrame:
    """One row: the share of suggestions bought later, and the same share over all products a customer had not bought."""
    pair = ["customer_id", "product_id"]
    customers = before.select("customer_id").distinct()
    bought_later = later.join(customers, "customer_id", "left_semi").select(*pair)
    hits = suggested.join(bought_later, pair, "left_semi").agg(F.count(F.lit(1)).alias("hits"))
    catalogue = products.agg(F.countDistinct("product_id")).first()[0]
    open_pairs = before.agg(F.countDistinct("customer_id") * F.lit(catalogue) - F.count(F.lit(1))).first()[0]
    counts = (suggested.count(), hits.first()[0], open_pairs, bought_later.count())
    share = lambda a, b: a / b if b else None
    return suggested.sparkSession.createDataFrame(
        [(counts[0], counts[1], share(counts[1], counts[0]), share(counts[3], counts[2]))],
        "suggestions bigint, bought_later bigint, share_bought_later double, share_by_chance double")


def sku_association_rules(pairs: DataFrame, min_orders: int = 5, min_support: float = 0.0001,
                          min_confidence: float = 0.1) -> DataFrame:
    """Rules "orders with these SKUs also hold that one" from ``(order_id, sku)`` pairs, all limits inclusive.

    SKU sets grow by one SKU a round, within the orders that hold them, and only sets
    that enough orders hold grow on. Nothing but counts per set leaves an order's task.
    Confidence and lift rest on whole numbers.
    """
    work_dir(pairs.sparkSession)
    listed = listed_skus(pairs).select("order_id", "sku").distinct()
    orders = listed.select("order_id").distinct().count()
    enough = (F.col("orders") >= min_orders) & (F.col("orders") / F.lit(orders) >= min_support)
    single = listed.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")).where(enough).checkpoint()
    baskets = (listed.join(bounded_broadcast(single.select("sku")), "sku", "left_semi").repartition(1 + orders // BASKETS_PER_TASK, "order_id")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("rest")).select("rest").checkpoint())

    def grown(held: DataFrame) -> DataFrame:
        return (held.select("items", "rest", F.posexplode("rest").alias("at", "sku"))
                .select(F.concat("items", F.array("sku")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest")))

    found = [single.select(F.array("sku").alias("items"), "orders")]
    held = grown(baskets.withColumn("items", F.array().cast("array<string>")))
    while not found[-1].isEmpty():
        held = grown(held)
        found.append(held.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(enough).checkpoint())
        held = held.join(bounded_broadcast(found[-1].select("items")), "items", "left_semi")
    sets = reduce(DataFrame.unionByName, found)
    rules = (sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("items"), "consequent", "orders"))
    confidence = F.col("orders") / F.col("with_antecedent")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    return (rules.join(sets.withColumnRenamed("orders", "with_antecedent"), "items")
            .where(confidence >= min_confidence).join(single, "consequent")
            .select(F.array_join("items", ":").alias("antecedent"), "consequent", "orders", confidence.alias("confidence"),
                    (confidence / (F.col("with_consequent") / F.lit(orders))).alias("lift")))
