"""Alerts for silent devices over restarts and late lines, and purchase paths against a count of all sequences. All rows are made up."""

import datetime as dt
import glob
import random
from collections import defaultdict
from urllib.parse import urlparse

import pandas as pd
import pytest

from tillroll.plans.purchase_paths import category_purchases, customer_purchase_paths
from tillroll.session import work_dir
from tillroll.streaming import read_silence_alerts, start_silence_alerts
from tillroll.streaming.silence import joined, runs_of

START = dt.datetime(2014, 1, 1)
day = lambda d: START + dt.timedelta(days=d)


def test_silence_is_reported_and_corrected(spark, scratch):
    def arrive(name, *lines):
        """Write (device, day) lines as a new file, let the stream catch up and return the alerts."""
        text = [(f"{day(d):%Y-%m-%d:%H:%M:%S}, Tarn 1, {device}, 1, 2, 3, 4, 5, 6, TRUE, enabled, disabled, 1.5, 2.5",) for device, d in lines]
        spark.createDataFrame([*text, ("2014-12-31, cut short",)], "value string").write.text(f"{scratch}/in/{name}")
        return follow()

    def follow():
        start_silence_alerts(spark, f"{scratch}/in/*", f"{scratch}/alerts", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        days = lambda t: None if t is None else (t - START) / dt.timedelta(days=1)
        return sorted((x.device_id, days(x.silent_since), days(x.back_at)) for x in read_silence_alerts(spark, f"{scratch}/alerts").collect() if x.alert_at == x.silent_since + dt.timedelta(days=7))

    assert arrive("1", ("a", 0), ("b", 1), ("b", 3)) == []
    assert arrive("2", ("b", 7)) == [("a", 0, None)]  # silent for exactly seven days, and no line of it since
    assert follow() == [("a", 0, None)]
    assert arrive("3", ("a", 20), ("c", 20.5)) == [("a", 0, 20), ("b", 7, None)]
    assert arrive("4", ("a", 6), ("b", 3), ("c", 1)) == [("a", 6, 20), ("b", 7, None), ("c", 1, 20.5)]  # late lines
    assert arrive("5", ("a", 12.5), ("a", 19), ("b", 15), ("b", 13.9)) == [("c", 1, 20.5)]
    assert arrive("6", ("d", 30)) == [("a", 20, None), ("b", 15, None), ("c", 1, 20.5), ("c", 20.5, None)]


def test_runs_of_one_device_are_joined_like_those_of_many():
    r = random.Random(3)
    for _ in range(200):
        runs = sorted((s, s + r.randrange(9)) for s in r.choices(range(60), k=r.randrange(1, 9)))
        many = runs_of(pd.DataFrame(runs, columns=["start", "end"]).assign(device_id="a"), 7)
        assert joined(runs, 7) == (many["start"].tolist(), many["end"].tolist())


@pytest.mark.parametrize("max_gap", [60, 7])
def test_paths_equal_a_count_of_all_sequences(spark, max_gap):
    r = random.Random(8)
    bought = {(c, r.choice([10, 20, 20, 30]), r.randrange(150)) for c in range(12) for _ in range(r.choice([1, 5, 9]))}
    rows = [(o, c, f"{day(d).date()} 00:00:00.0", cat) for o, (c, cat, d) in enumerate(sorted(bought))]
    orders = spark.createDataFrame([r[:3] for r in rows] * 2 + [(900, None, "2014-01-01 00:00:00.0")], "order_id long, order_customer_id long, order_date string")
    items = spark.createDataFrame([(r[0], r[3] + 1) for r in rows] * 2 + [(900, 11), (901, 11), (0, 99)], "order_item_order_id long, order_item_product_id long")
    products = spark.createDataFrame([(11, 10), (21, 20), (31, 30)], "product_id long, product_category_id long")

    followers = defaultdict(set)

    def walk(customer, path, last):
        if len(path) > 1:
            followers[path].add(customer)
        for c, cat, d in bought:
            if c == customer and (last is None or 1 <= d - last <= max_gap):
                walk(customer, (*path, cat), d)

    everyone = {c for c, _, _ in bought}
    for customer in everyone:
        walk(customer, (), None)
    expected = {">".join(map(str, p)): (len(p), len(c), len(c) / len(everyone)) for p, c in followers.items() if len(c) >= 3}
    got = customer_purchase_paths(category_purchases(orders, items, products), min_share=0.2, min_customers=3, max_gap=max_gap).collect()
    assert {x.path: tuple(x[1:]) for x in got} == expected and len(got) == len(expected) > 3
    assert customer_purchase_paths(category_purchases(orders.limit(0), items, products)).count() == 0


def test_only_the_purchases_are_stored_however_many_paths_there_are(spark):
    bought = spark.createDataFrame([(c, cat, d) for c in range(3) for cat in range(3) for d in (1, 2, 3, 4)], "customer long, category long, day int")
    work_dir(spark)
    stored = lambda: set(glob.glob(f"{urlparse(spark.sparkContext.getCheckpointDir()).path}/rdd-*"))
    before = stored()
    assert customer_purchase_paths(bought, min_customers=3).count() == 3**2 + 3**3 + 3**4
    assert len(stored() - before) == 1
