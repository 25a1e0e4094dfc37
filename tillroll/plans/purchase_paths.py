"""Sequences of categories that many customers buy from one after the other."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.operators import bounded_broadcast
from tillroll.plans.retail import orders_once
from tillroll.session import work_dir


def category_purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The days on which each customer bought from each category: customer, category, day (a number)."""
    known = orders_once(orders, "order_customer_id", "order_date").where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_id").alias("order_item_order_id"), F.col("order_customer_id").alias("customer"), F.unix_date(day_of(F.col("order_date"))).alias("day"))
    category = bounded_broadcast(products.select(F.col("product_id").alias("order_item_product_id"), F.col("product_category_id").alias("category")))
    bought = items.select("order_item_order_id", "order_item_product_id").join(category, "order_item_product_id").select("order_item_order_id", "category").distinct()
    return bought.join(known, "order_item_order_id").select("customer", "category", "day").distinct()


def _followers(batches: Iterator[pa.RecordBatch], paths: list[tuple[str, ...]], max_gap: int) -> Iterator[pa.RecordBatch]:
    """How many customers of each batch follow each of the sorted ``paths``, by its position: number, customers."""
    for batch in batches:
        bought = batch.column("bought")
        customer, day = pc.list_parent_indices(bought).to_numpy(), bought.flatten().field("day").to_numpy().astype(np.int64)
        # Purchases as points in time on one line, on which customers lie more than ``max_gap`` days apart.
        width = int(np.ptp(day)) + max_gap + 1 if len(day) else 1
        points = customer * width + (day - day.min(initial=2**31))
        category = bought.flatten().field("category").dictionary_encode()
        code = category.indices.to_numpy()
        order = np.lexsort((points, code))
        times = dict(zip(category.dictionary.to_pylist(), np.split(points[order], np.flatnonzero(np.diff(code[order])) + 1)))
        # ends: for each start of the path, the times at which a customer has completed it.
        ends, before, found = [], (), np.zeros(len(paths), np.int64)
        for number, path in enumerate(paths):
            del ends[len(commonprefix([before, path])):]
            for step in path[len(ends):]:
                now = times.get(step, points[:0])
                if ends:
                    last = np.searchsorted(ends[-1], now) - 1
                    now = now[last >= 0]
                    now = now[now - ends[-1][last[last >= 0]] <= max_gap]
                ends.append(now)
            before, found[number] = path, np.count_nonzero(np.diff(ends[-1] // width, prepend=-1))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(found[some])], ["number", "customers"])


def customer_purchase_paths(purchases: DataFrame, min_share: float = 0.01, min_customers: int = 10, max_gap: int = 60) -> DataFrame:
    """Paths of two or more categories that at least ``min_customers`` customers and ``min_share`` of all follow: path, steps, customers, share.

    A customer follows a path if they bought from its categories in this order, each
    time 1 to ``max_gap`` days after the time before. Other purchases may lie between.

    Paths grow by one category a round. A path is tried only if it is frequent without
    its first and without its last category. Tasks get the paths to try, whose number
    depends on ``min_share`` and not on the number of customers, and return only counts.
    """
    spark = purchases.sparkSession
    work_dir(spark)
    dated = F.col("day").isNotNull() & F.col("category").isNotNull()
    customers = purchases.groupBy("customer").agg(F.collect_list(F.when(dated, F.struct("day", F.col("category").cast("string").alias("category")))).alias("bought")).checkpoint()
    everyone = customers.count()
    least = max(min_customers, min_share * everyone)
    single = customers.select(F.explode(F.array_distinct("bought.category")).alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("customers"))
    frequent, found = [(x.category,) for x in single.where(F.col("customers") >= least).collect()], []
    while frequent:
        follow = defaultdict(list)
        for path in frequent:
            follow[path[:-1]].append(path[-1])
        paths = sorted((*path, step) for path in frequent for step in follow[path[1:]])
        counts = (customers.select("bought").mapInArrow(lambda batches, paths=paths: _followers(batches, paths, max_gap), "number long, customers long")
                  .groupBy("number").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least).collect())
        frequent = [paths[x.number] for x in counts]
        found += [(">".join(path), len(path), x.customers, x.customers / everyone) for path, x in zip(frequent, counts)]
    return spark.createDataFrame(found, "path string, steps int, customers long, share double")
