"""Customer history, customers for outsiders and demand forecasts on made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from tillroll import schemas
from tillroll.plans import customer_history as history
from tillroll.plans.demand import demand_forecast, forecast_errors, units_per_period
from tillroll.plans.sharing import PLACE, shareable_customers

day = lambda d: dt.date(2014, 1, d)


def customers(spark, rows):
    """Customers from (id, state, city, zip) rows."""
    return spark.createDataFrame([(i, f"Ann{i}", None, f"a{i}@example.com", "X", "1 Elm Road", city, state, code) for i, state, city, code in rows], schemas.CUSTOMERS)


def test_history_gives_back_every_delivery(spark, scratch):
    path, lists = f"{scratch}/history", {}
    assert history.read_history(spark, path).count() == 0
    r = random.Random(1)
    for d in (1, 5, 9, 20):
        lists[d] = [(i, r.choice(["CA", "ca", None]), "Lima", r.choice(["1", None])) for i in range(30) if r.random() < 0.7]
        for _ in range(2):  # every delivery comes twice
            history.merge_delivery(spark, customers(spark, lists[d]), day(d), path)
    for d, rows in lists.items():
        for later in (0, 3):
            got = history.customers_on(spark, path, day(d + later)).collect()
            assert Counter(map(tuple, got)) == Counter(map(tuple, customers(spark, rows).collect()))
    assert history.customers_on(spark, path, dt.date(2013, 1, 1)).count() == 0
    versions = history.read_history(spark, path).collect()
    assert len({(v.customer_id, v.valid_from) for v in versions}) == len(versions)
    assert all(v.valid_to is None or v.valid_to > v.valid_from for v in versions)
    neighbours = {(v.customer_id, v.valid_to): tuple(v[:9]) for v in versions}
    assert all(neighbours.get((v.customer_id, v.valid_from)) != tuple(v[:9]) for v in versions)  # an equal row starts no version
    with pytest.raises(ValueError, match="already merged"):
        history.merge_delivery(spark, customers(spark, []), day(2), path)


@pytest.mark.parametrize("rest", [0, 1])
def test_no_customer_stands_alone(spark, rest):
    places = [("CA", "Napa", "1")] * 3 + [("CA", "Napa", "2")] * 2 + [("CA", "Napa", None)] + [("CA", "Ojai", "3")] * 2 + [("CA", None, "3")] + [
        ("PR", "Ponce", "4"), (None, "Ponce", "4")] + [("NY", "Troy", "5")] * rest
    rows = [(i, *p) for i, p in enumerate(places)]
    orders = spark.createDataFrame([(o, "2014-01-01", o % 5, "CLOSED") for o in range(20)] * 2, schemas.ORDERS)
    shared, their_orders = shareable_customers(customers(spark, rows), orders, "a secret", k=3)
    got = shared.collect()
    expected = [("CA", "Napa", "1", 3)] * 3 + [("CA", "Napa", None, 2)] * 3 + [("CA", None, None, 1)] * 3 + [(None, None, None, 0)] * (3 * rest)
    assert Counter(tuple(x[1:5]) for x in got) == Counter(expected)
    assert len({x.customer_key for x in got}) == len(got) and min(Counter(tuple(x[c] for c in PLACE) for x in got).values()) >= 3
    assert Counter(x.customer_key for x in their_orders.collect()) == {x.customer_key: x.orders for x in got if x.orders}
    other = shareable_customers(customers(spark, rows), orders, "another", k=3)[0].collect()
    assert not {x.customer_key for x in other} & {x.customer_key for x in got}
    assert shared.columns == ["customer_key", *PLACE, "kept", "orders"] and their_orders.columns == ["order_id", "order_date", "order_status", "customer_key"]


def test_forecasts_use_the_past_only_and_beat_repeating(spark):
    r, as_of = random.Random(2), dt.date(2014, 7, 1)
    sales = [(as_of + dt.timedelta(days=d), p, r.randint(1, 3)) for p in range(60) for d in range(-300, 28) if r.random() < p / 600]
    products = spark.createDataFrame([(p,) for p in range(62)], "product_id long")

    def periods(sales):
        orders = spark.createDataFrame([(i, f"{d} 00:00:00.0", 1, "CLOSED") for i, (d, _, _) in enumerate(sales)] * 2, schemas.ORDERS)
        items = spark.createDataFrame([(i, i, p, n, 1.0, 1.0) for i, (_, p, n) in enumerate(sales)] * 2, schemas.ORDER_ITEMS)
        return units_per_period(orders, items, products, as_of, 28)

    known = periods(sales)
    sold = Counter()
    for d, p, n in sales:
        if d >= as_of:
            sold[p] += n
    assert {x.product_id: x.units for x in known.where("period = 0").collect()} == dict(sold)
    forecast = {x.product_id: x.expected_units for x in demand_forecast(known, products).collect()}
    assert len(forecast) == 62 and forecast[0] == forecast[61] == 0 and min(forecast.values()) >= 0
    errors = forecast_errors(demand_forecast(known, products), known).first()
    assert errors.forecast == pytest.approx(sum(abs(forecast[p] - sold[p]) for p in forecast)) and errors.forecast <= 0.9 * errors.repeating
    before = periods([s for s in sales if s[0] < as_of])
    assert {x.product_id: x.expected_units for x in demand_forecast(before, products).collect()} == pytest.approx(forecast)
    assert demand_forecast(known.limit(0), products).where("expected_units = 0").count() == 62
