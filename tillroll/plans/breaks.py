"""Days on which a category's daily revenue moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.functions.money import exact_sum
from tillroll.operators import bounded_broadcast
from tillroll.plans.prices import dated_items


def best_periods(values: np.ndarray, shortest: int = 7, prune: bool = True) -> tuple[float, list[int]]:
    """Divide a series into periods of steady level: the least cost, and where each period starts.

    A period costs its squared differences from its mean, and ``2 v ln n`` besides,
    where v is half the mean squared difference between neighbours. Of equal costs
    the one with fewer periods is taken. Starts that can never be best again are left
    out of later comparisons unless ``prune`` is off.
    """
    n = len(values)
    sums, squares = np.zeros((2, n + 1))
    np.cumsum(values, out=sums[1:])
    np.cumsum(values ** 2, out=squares[1:])
    penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    equal = 1e-9 * (squares[-1] + 1e-9)  # costs that differ by less are equal but for rounding
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    open_until = np.full(n + 1, n + 1)
    for end in range(min(shortest, n), n + 1):
        begins = np.flatnonzero(open_until[:max(1, end - shortest + 1)] > end)
        within = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        total = cost[begins] + np.maximum(within, 0)
        near = np.flatnonzero(total <= total.min() + equal)
        best = near[np.argmin(periods[begins[near]])]
        cost[end], start[end] = total[best] + penalty, begins[best]
        periods[end] = periods[begins[best]] + 1
        if prune:  # a period may then end here and another begin, at no greater cost
            worse = begins[total > cost[end] + equal]
            open_until[worse] = np.minimum(open_until[worse], end + shortest)
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return float(cost[n]), starts[::-1]


def revenue_breaks(orders: DataFrame, items: DataFrame, products: DataFrame, shortest: int = 7) -> DataFrame:
    """Periods of steady daily revenue per category: category_id, first_day, last_day, daily_revenue.

    Every period but a category's first starts with a break. The usual differences
    between weekdays are taken out before periods are sought, and ``daily_revenue``
    is the mean of the revenue itself. Days without sales count as 0, from the first
    order's day to the last one's. Spark adds up the revenue; a category's series
    then has one number a day, and each is divided in one task.
    """
    days = orders.select(day_of(F.col("order_date")).alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = days["first"], days["last"]
    category = bounded_broadcast(products.select(F.col("product_id").alias("order_item_product_id"), F.col("product_category_id").alias("category_id")))
    revenue = (dated_items(orders, items, "order_item_product_id", "order_item_subtotal").where(F.col("order_date").isNotNull())
               .groupBy("order_item_product_id", "order_date").agg(exact_sum("order_item_subtotal").alias("revenue"))
               .join(category, "order_item_product_id")
               .groupBy("category_id", "order_date").agg(F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")))

    def divide(sales: pd.DataFrame) -> pd.DataFrame:
        daily = np.zeros((last - first).days + 1)
        daily[[(day - first).days for day in sales["order_date"]]] = sales["revenue"]
        level = daily.copy()
        for weekday in range(min(7, len(daily))):
            level[weekday::7] -= daily[weekday::7].mean()
        starts = best_periods(level, shortest)[1]
        day = lambda i: first + pd.Timedelta(days=i).to_pytimedelta()
        return pd.DataFrame([(sales["category_id"].iloc[0], day(a), day(b - 1), daily[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(daily)])],
                            columns=["category_id", "first_day", "last_day", "daily_revenue"])

    return revenue.groupBy("category_id").applyInPandas(divide, "category_id long, first_day date, last_day date, daily_revenue double")
