"""Units of each product that will sell in the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.prices import dated_items

# How fast old sales lose weight from one period to the one before it, and how cautiously a mean is read:
# sales are lopsided, so a little less than the mean is closer as a rule. Past periods show which pair fits best.
FADING = [0.3, 0.6, 0.8, 0.9, 0.97]
CAUTION = [0.7, 0.8, 0.9, 1.0]
TRIALS = 6


def units_per_period(orders: DataFrame, items: DataFrame, products: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Units sold per product and period of ``days``; 0 starts at ``as_of``, 1 is the one before it."""
    ago = F.datediff(F.lit(as_of), "order_date")
    return (dated_items(orders, items, "order_item_product_id", "order_item_quantity").where(F.col("order_date").isNotNull())
            .groupBy(F.col("order_item_product_id").alias("product_id"), F.ceil(ago / days).cast("int").alias("period"))
            .agg(F.sum("order_item_quantity").alias("units")).join(products.select("product_id").distinct(), "product_id", "left_semi"))


def demand_forecast(past: DataFrame, products: DataFrame) -> DataFrame:
    """Units expected of every product in the period after ``past``: product_id, expected_units.

    The forecast is a mean of past periods in which recent ones weigh more. How much
    more is chosen by forecasting the latest ``TRIALS`` periods from those before them
    and comparing with what was sold. A product that never sold is expected to sell 0.
    """
    past = past.where(F.col("period") > 0)
    periods = past.agg(F.max("period")).first()[0] or 0

    def mean(before: int, fading: float):
        """Faded mean of the periods that lie before period ``before``."""
        weight = sum(fading ** i for i in range(max(1, periods - before)))
        return F.sum(F.when(F.col("period") > before, F.pow(F.lit(fading), F.col("period") - before - 1) * F.col("units")).otherwise(0.0)) / weight

    trials = [(b, f) for b in range(1, min(TRIALS, periods - 1) + 1) for f in FADING]
    best = (0.9, 1.0)
    if trials:
        sold = lambda b: F.sum(F.when(F.col("period") == b, F.col("units")).otherwise(0))
        tried = past.groupBy("product_id").agg(*(sold(b).alias(f"sold{b}") for b in {b for b, _ in trials}), *(mean(b, f).alias(f"mean{i}") for i, (b, f) in enumerate(trials)))
        off = tried.agg(*(F.sum(F.abs(F.col(f"sold{b}") - c * F.col(f"mean{i}"))).alias(f"off{i}_{j}") for i, (b, _) in enumerate(trials) for j, c in enumerate(CAUTION))).first()
        total = {(f, c): sum(off[f"off{i}_{j}"] for i, (_, x) in enumerate(trials) if x == f) for f in FADING for j, c in enumerate(CAUTION)}
        best = min(total, key=total.get)
    expected = past.groupBy("product_id").agg((best[1] * mean(0, best[0])).alias("expected_units"))
    return products.select("product_id").distinct().join(expected, "product_id", "left").fillna(0.0, ["expected_units"])


def forecast_errors(forecast: DataFrame, periods: DataFrame) -> DataFrame:
    """Summed absolute differences from the units really sold: of the forecast, and of repeating the period before."""
    units = periods.where("period in (0, 1)").groupBy("product_id").agg(*(F.sum(F.when(F.col("period") == p, F.col("units")).otherwise(0)).alias(c) for p, c in ((0, "sold"), (1, "before"))))
    both = forecast.join(units, "product_id", "left").fillna(0, ["sold", "before"])
    return both.agg(F.sum(F.abs(F.col("expected_units") - F.col("sold"))).alias("forecast"), F.sum(F.abs(F.col("before") - F.col("sold"))).alias("repeating"))
