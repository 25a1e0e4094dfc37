"""Prices as of a day, lifetimes, meetings, reach, revenue levels, product ranks and record linkage on small made-up data."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import same_person
from tillroll.plans.breaks import best_periods, revenue_breaks
from tillroll.plans.devices import device_log_typed
from tillroll.plans.lifetimes import account_lifetimes, chi_square_tail, lifetimes_differ
from tillroll.plans.meetings import device_meetings
from tillroll.plans.network import product_network_rank
from tillroll.plans.prices import item_price_as_of
from tillroll.plans.reach import add_to_summaries, read_summaries, rolling_device_reach
from tillroll.plans.same_person import same_person_candidates, share_found

DAY = dt.date(2014, 1, 1)


def shop(spark, sales):
    """Orders and items from (day, product, price) rows, one order each, all of them delivered twice."""
    orders = spark.createDataFrame([(i, f"{DAY + dt.timedelta(days=d)} 00:00:00.0" if d is not None else "soon", 1, "CLOSED") for i, (d, _, _) in enumerate(sales)] * 2, schemas.ORDERS)
    items = spark.createDataFrame([(i, i, p, 1, price, price) for i, (_, p, price) in enumerate(sales)] * 2 + [(999, 999, 1, 1, 5.0, 5.0)], schemas.ORDER_ITEMS)
    return orders, items


def test_prices_equal_a_search_of_all_earlier_sales(spark):
    r = random.Random(1)
    sales = [(r.randrange(12), r.randrange(4), float(r.randrange(9))) for _ in range(150)] + [(3, 77, 1.0), (None, 1, 2.0)]
    expected = []
    for i, (day, product, price) in enumerate(sales):
        earlier = max(((d, j) for j, (d, p, _) in enumerate(sales) if p == product and None not in (d, day) and d < day), default=None)
        date = lambda d: None if d is None else DAY + dt.timedelta(days=d)
        expected.append((i, product, date(day), price, *((date(earlier[0]), sales[earlier[1]][2]) if earlier else (None, None))))
    assert Counter(map(tuple, item_price_as_of(*shop(spark, sales)).collect())) == Counter(expected)


def accounts(spark, rows):
    """Accounts from (state, months lived, closed), seen until 2013-12."""
    month = lambda m: dt.datetime(m // 12, m % 12 + 1, 15)
    end = 2013 * 12 + 11
    rows = [(s, month(end - 100 if closed else end - age), month(end - 100 + age) if closed else None) for s, age, closed in rows] + [("early", month(end), month(end - 1))]
    return spark.createDataFrame(rows, "state string, created_at timestamp_ntz, closed_at timestamp_ntz")


def test_lifetimes_and_their_test_equal_a_published_example(spark):
    # Months of remission of 21 treated and 21 untreated patients (Freireich and others, 1963).
    treated = [("6-MP", t, True) for t in (6, 6, 6, 7, 10, 13, 16, 22, 23)] + [("6-MP", t, False) for t in (6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35)]
    untreated = [(None, t, True) for t in (1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23)]
    table = account_lifetimes(accounts(spark, treated + untreated))
    rows = {(r.state, r.month_of_life): r for r in table.collect()}
    assert len(rows) == 36 + 24 and [rows["6-MP", m].at_risk for m in (6, 7, 35)] == [21, 17, 1]
    assert [round(rows["6-MP", m].share_open, 4) for m in (5, 6, 7, 10, 13, 16, 22, 35)] == [1, 0.8571, 0.8067, 0.7529, 0.6902, 0.6275, 0.5378, 0.4482]
    test = lifetimes_differ(table).first()
    assert round(test.chi_square, 2) == 16.79 and test.degrees_of_freedom == 1 and test.p_value == pytest.approx(4.17e-5, rel=0.01)
    assert lifetimes_differ(table.limit(0)).first().p_value == 1.0
    assert chi_square_tail(5.991, 2) == pytest.approx(0.05, abs=1e-4) and chi_square_tail(7.815, 3) == pytest.approx(0.05, abs=1e-4)


def log(spark, lines):
    """Typed rows of (device, model, time, latitude, longitude)."""
    text = [(f"{t:%Y-%m-%d:%H:%M:%S}, {m}, {d}, 1, 2, 3, 4, 5, 6, TRUE, enabled, disabled, {x}, {y}",) for d, m, t, x, y in lines]
    return device_log_typed(spark.createDataFrame([*text, ("cut short",)], "value string")).rows


@pytest.mark.parametrize("cell_lines", [20_000, 3])
def test_meetings_equal_all_pairs(spark, cell_lines):
    r = random.Random(3)
    start = dt.datetime(2014, 1, 1)
    lines = [(f"d{r.randrange(6)}", "m", start + dt.timedelta(minutes=r.randrange(-300, 300)), f"{r.randrange(-3, 4) / 10}", f"{r.randrange(-30, 30) / 100}") for _ in range(250)]
    lines += lines[:20] + [("D0", "m", start, "34.2", "-7.1"), ("d0", "m", start + dt.timedelta(hours=1), "34.3", "-7.2"), ("d1", "m", start + dt.timedelta(minutes=61), "34.3", "-7.2")]
    expected = defaultdict(list)
    for a, b in combinations(lines, 2):
        near = all(abs(round(100 * float(a[i])) - round(100 * float(b[i]))) <= 10 for i in (3, 4)) and abs(a[2] - b[2]) <= dt.timedelta(hours=1)
        if a[0] != b[0] and near:
            expected[min(a[0], b[0]), max(a[0], b[0])].append(max(a[2], b[2]))
    got = device_meetings(log(spark, lines), cell_lines=cell_lines).collect()
    assert {(x.device_a, x.device_b): (x.meetings, x.first_at) for x in got} == {k: (len(v), min(v)) for k, v in expected.items()}
    assert len(got) == len(expected) > 15


def test_reach_takes_late_and_repeated_lines(spark, scratch):
    r = random.Random(4)
    day = lambda d: dt.datetime(2014, 1, 1) + dt.timedelta(days=d, hours=r.randrange(24))
    early = [(f"d{r.randrange(3000)}", "A 1", day(r.randrange(20)), 1, 1) for _ in range(4000)]
    late = [(f"d{r.randrange(40)}", r.choice(["A 1", "B 2"]), day(r.choice([3, 9, 60])), 1, 1) for _ in range(300)]
    folder = f"{scratch}/summaries"
    for delivery in (early, late, late):
        add_to_summaries(log(spark, delivery), folder)
    seen = defaultdict(set)
    for device, model, at, *_ in early + late:
        seen[model, (at - dt.datetime(2014, 1, 1)).days].add(device)
    got = {(x.day, x.model): x[2:] for x in rolling_device_reach(read_summaries(spark, folder)).collect()}
    expected = {}
    for model in ("A 1", "B 2"):
        for d in range(61):
            counts = [len(set().union(*(seen.get((model, x), set()) for x in range(d - n + 1, d + 1)))) for n in (1, 7, 28)]
            if counts[-1]:
                expected[DAY + dt.timedelta(days=d), model] = counts
    assert got.keys() == expected.keys()
    assert all(abs(a - b) <= max(1, 0.02 * b) for k in got for a, b in zip(got[k], expected[k]))


def test_periods_cost_least_and_breaks_are_found(spark):
    r = np.random.default_rng(5)
    for levels in ([0], [0, 9], [5, -5, 20, 0], [1, 1.5, 1]):
        values = np.concatenate([x + r.normal(0, 1, r.integers(9, 40)) for x in levels])
        assert best_periods(values) == best_periods(values, prune=False)
    values = np.concatenate([r.normal(0, 1, 8), r.normal(7, 1, 9)])
    penalty = np.mean(np.diff(values) ** 2) * math.log(17)
    off = lambda x: ((x - x.mean()) ** 2).sum() + penalty
    assert best_periods(values)[0] == pytest.approx(min(off(values), *(off(values[:i]) + off(values[i:]) for i in range(7, 11))))
    assert best_periods(np.zeros(30))[1] == [0] and best_periods(np.array([1.0, 50.0]))[1] == [0]
    assert best_periods(np.array([5.0]))[1] == [0]

    sales = [(d, 1, 100.0 + 5 * (d % 7) + d % 3 + (60 if d >= 50 else 0)) for d in range(90)] + [(10, 2, 8.0)]
    products = spark.createDataFrame([(1, 10), (2, 20)], "product_id long, product_category_id long")
    got = {(x.category_id, (x.first_day - DAY).days, (x.last_day - DAY).days): x.daily_revenue for x in revenue_breaks(*shop(spark, sales), products).collect()}
    assert {k for k in got if k[0] == 10} == {(10, 0, 49), (10, 50, 89)}
    assert got[10, 0, 49] == pytest.approx(np.mean([s[2] for s in sales[:50]]))


def test_product_ranks_equal_a_dense_solution(spark):
    r = random.Random(6)
    baskets = [(o, r.choice([1, 1, 2, 3, 4, 5, 6, 7, 99])) for o in range(60) for _ in range(3)] + [(500, 8), (501, 10), (501, 11)]
    items = spark.createDataFrame(baskets, "order_item_order_id long, order_item_product_id long")
    n, sets = 12, defaultdict(set)  # product 12 is never sold, 99 is unknown
    for o, p in baskets:
        sets[o].add(p)
    w = np.zeros((n, n))
    for s in sets.values():
        for a, b in combinations(sorted(s - {99}), 2):
            w[a - 1, b - 1] += 1
            w[b - 1, a - 1] += 1
    step = np.where(w.sum(0) > 0, w / np.maximum(w.sum(0), 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    products = spark.createDataFrame([(i + 1,) for i in range(n)], "product_id long")
    got = {x.product_id: (x.partners, x.score) for x in product_network_rank(items, products).collect()}
    assert [got[i + 1][0] for i in range(n)] == (w > 0).sum(0).tolist()
    assert [got[i + 1][1] for i in range(n)] == pytest.approx(expected.tolist(), rel=1e-9) and sum(s for _, s in got.values()) == pytest.approx(1)
    assert [x.score for x in product_network_rank(items.limit(0), products).collect()] == pytest.approx([1 / n] * n)


@pytest.mark.parametrize("crowded", [1_000_000, 4])
def test_misspelt_people_are_found(spark, crowded):
    r = random.Random(7)
    pick = lambda n, kind: f"{kind}{''.join(r.choice('aeiou') + r.choice('lmnrst') for _ in range(2))}{r.randrange(n)}"
    firsts, lasts, streets = ([pick(9, k) for _ in range(30)] for k in "FLS")
    person = lambda: [r.choice(firsts), r.choice(lasts), f"{r.randrange(1, 3000)} {r.choice(streets)} Road", *r.choice([("Lima", "PR"), ("Oslo", "CA")]), f"{r.randrange(200):05d}"]

    def misspelt(p):
        p, field = list(p), r.randrange(3)
        at = r.randrange(len(p[field]))
        p[field] = p[field][:at] + r.choice(["", "x", 2 * p[field][at]]) + p[field][at + 1:]
        return [x.upper() if r.random() < 0.3 else f" {x} " for x in p[:5]] + [p[5] if r.random() < 0.8 else None]

    known = [person() for _ in range(600)]
    names = ", ".join(f"{c} string" for c in same_person.FIELDS)
    a = spark.createDataFrame([(i, *p) for i, p in enumerate(known)] + [(9000, *[None] * 6)], f"account_id long, {names}")
    others = [(1000 + i, *person()) for i in range(600)] + [(9001, *[None] * 6)]
    customers = ", ".join(f"customer_{c} string" for c in ("fname", "lname", "street", "city", "state", "zipcode"))
    b = spark.createDataFrame([(i, *misspelt(p)) for i, p in enumerate(known) if i % 2] + others, f"customer_id long, {customers}")
    found = same_person_candidates(a, b, crowded=crowded)
    rows = found.collect()
    assert all(0.5 < x.probability <= 1 for x in rows) and len({x[:2] for x in rows}) == len(rows)
    assert sum(x.account_id == x.customer_id for x in rows) >= 0.95 * max(300, len(rows))
    report = share_found(found, a.where("account_id % 2 = 1").select("account_id", F.col("account_id").alias("customer_id"))).first()
    assert report.known == 300 and report.share >= 0.95
    assert same_person_candidates(a.limit(0), b).count() == 0
