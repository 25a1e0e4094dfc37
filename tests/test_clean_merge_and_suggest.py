"""Hand-built edges and brute-force checks of the cleaning, merging, suggestion and clustering jobs."""

from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import tables
from tillroll import schemas
from tillroll.plans import locations, order_store, runs, sales_report, suggestions
from tillroll.sources.files import read_table_file


def orders(spark, *rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_merge_keeps_other_months_and_moves_orders(spark, scratch):
    table, staging = f"{scratch}/orders", f"{scratch}/staging"
    first = orders(spark, (1, "2014-01-05", 1, "PENDING"), (2, "2014-02-05", 1, "PENDING"), (3, "2014-03-05", 1, "PENDING"))
    order_store.merge_orders(spark, first, table, staging)
    march = {p.name for p in Path(f"{table}/order_month=2014-03").glob("*.parquet")}
    # Order 2, the only one of February, moves to January; order 4 is new and delivered twice.
    second = orders(spark, (2, "2014-01-09", 1, None), (4, "2014-01-10", None, "CLOSED"), (4, "2014-01-10", None, "CLOSED"), (None, None, None, None))
    expected = [(1, "2014-01-05", 1, "PENDING", "2014-01"), (2, "2014-01-09", 1, None, "2014-01"),
                (3, "2014-03-05", 1, "PENDING", "2014-03"), (4, "2014-01-10", None, "CLOSED", "2014-01")]
    for _ in range(2):
        merged = order_store.merge_orders(spark, second, table, staging)
        assert sorted(map(tuple, merged.collect())) == expected
    assert march == {p.name for p in Path(f"{table}/order_month=2014-03").glob("*.parquet")}
    assert sorted(map(tuple, order_store.merge_orders(spark, orders(spark), table, staging).collect())) == expected


def test_a_merge_cut_off_while_replacing_months_is_finished(spark, scratch, monkeypatch):
    table, staging = f"{scratch}/orders", f"{scratch}/staging"
    order_store.merge_orders(spark, orders(spark, (1, "2014-01-05", 1, "PENDING")), table, staging)
    with monkeypatch.context() as patch:
        calls = []
        replace = order_store._replace_months

        def cut_off(*args):
            calls.append(args)
            if len(calls) == 2:  # the months are staged, and the process ends here
                raise KeyboardInterrupt
            replace(*args)
        patch.setattr(order_store, "_replace_months", cut_off)
        with pytest.raises(KeyboardInterrupt):
            order_store.merge_orders(spark, orders(spark, (2, "2014-01-06", 1, "CLOSED")), table, staging)
    merged = order_store.merge_orders(spark, orders(spark, (3, "2014-02-06", 1, "CLOSED")), table, staging)
    assert sorted(r["order_id"] for r in merged.collect()) == [1, 2, 3]


def test_suggestions_are_new_complete_and_better_than_chance(spark):
    path = tables("sf0.01")
    frames = [read_table_file(spark, path, f"retail_{t}") for t in ("customers", "orders", "order_items", "products")]
    bought = suggestions.purchases(*frames).persist()
    before, later = bought.where("day < '2014-07-01'"), bought.where("day >= '2014-07-01'")
    suggested = runs.run_customer_product_suggestions(spark, path)
    rows = suggested.collect()
    had = {(r[0], r[1]) for r in before.collect()}
    assert not {(r["customer_id"], r["product_id"]) for r in rows} & had
    assert Counter(r["customer_id"] for r in rows) == {c: 5 for c, _ in had}
    rates = suggestions.suggestion_hit_rates(suggested, before, later, frames[3]).first()
    assert rates["share_bought_later"] >= 2 * rates["share_by_chance"]


def test_suggestions_equal_scoring_every_product(spark):
    catalogue = {p: (None if p == 9 else p % 3) for p in range(10)}
    had = {1: {0, 3, 4}, 2: {1}, 3: set(range(8)), 4: {0, 3, 6, 9}, 5: set(catalogue)}
    products = spark.createDataFrame(list(catalogue.items()), "product_id bigint, product_category_id bigint")
    bought = spark.createDataFrame([(c, p) for c, ps in had.items() for p in ps], "customer_id bigint, product_id bigint")
    buyers = Counter(p for ps in had.values() for p in ps)
    in_category = Counter()
    for p, n in buyers.items():
        in_category[catalogue[p]] += n

    def score(c, p):
        own = sum(catalogue[q] == catalogue[p] for q in had[c])
        shared = suggestions.SHARED_TASTE
        taste = (own + shared * in_category[catalogue[p]] / sum(buyers.values())) / (len(had[c]) + shared)
        return taste * buyers[p] / in_category[catalogue[p]]
    expected = {c: sorted((round(-score(c, p), 9) for p in set(catalogue) - ps))[:3] for c, ps in had.items() if ps != set(catalogue)}
    got = {}
    for r in suggestions.suggest_products(bought, products, 3).orderBy("customer_id", "rank").collect():
        got.setdefault(r["customer_id"], []).append(round(-r["score"], 9))
    assert got == expected


def test_association_rules_equal_counting_all_sets(spark):
    baskets = [{"a", "b", "c"}, {"a", "b", "c"}, {"a", "b"}, {"b", "c"}, {"a"}, {"d", "a"}, {"é", "b"}, {"é", "b", "a"}]
    pairs = spark.createDataFrame([(str(i), s) for i, b in enumerate(baskets) for s in [*b, *b, ""]], "order_id string, sku string")
    count = Counter(frozenset(s) for b in baskets for k in range(1, 4) for s in combinations(b, k))
    expected = {(":".join(sorted(s - {x})), x): (n, n / count[s - {x}], n / count[s - {x}] / (count[frozenset([x])] / 8))
                for s, n in count.items() if len(s) > 1 and n >= 2 for x in s if n / count[s - {x}] >= 0.5}
    got = {(r[0], r[1]): tuple(r)[2:] for r in suggestions.sku_association_rules(pairs, 2, 0.25, 0.5).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert suggestions.sku_association_rules(pairs.limit(0)).isEmpty()


def test_association_rules_do_not_depend_on_how_many_orders_a_task_holds(spark, monkeypatch):
    pairs = spark.createDataFrame([(str(i), s) for i in range(30) for s in "abcd"[i % 3:]], "order_id string, sku string")
    rules = lambda: sorted(map(tuple, suggestions.sku_association_rules(pairs).collect()))
    expected = rules()
    monkeypatch.setattr(suggestions, "BASKETS_PER_TASK", 4)
    assert rules() == expected and len(expected) == 28


@pytest.mark.parametrize("k, spots, areas", [(3, [(0, 0), (0, 0), (1, 1)], 2), (2, [(i % 7, i % 5) for i in range(99)], 2),
                                             (1, [(0, 0), (2, 2)], 1), (4, [], 0), (3, [(0, 0)] * 50 + [(5, 5), (9, 0)], 3)])
def test_areas_lie_at_the_mean_of_their_positions(spark, k, spots, areas):
    positions = spark.createDataFrame([(float(a), float(b)) for a, b in spots], "latitude double, longitude double")
    got = locations.location_clusters(positions, k).collect()
    assert len(got) == areas and sum(r["lines"] for r in got) == len(spots)
    held = {i: [] for i in range(len(got))}
    for a, b in spots:
        held[min(held, key=lambda i: (a - got[i][0]) ** 2 + (b - got[i][1]) ** 2)].append((a, b))
    for i, mine in held.items():
        assert all(abs(sum(p[j] for p in mine) / len(mine) - got[i][j]) <= 0.01 for j in (0, 1))


def test_any_report_may_be_given(spark):
    frame = orders(spark, (1, "2014-01-05", 1, "CLOSED"))
    assert sales_report.run_report(spark, {"orders": frame}, "SELECT count(*) FROM orders").first()[0] == 1


def test_subtotals_count_an_order_once_and_keep_no_order_ids(spark):
    report = sales_report.run_report(spark, {
        "orders": orders(spark, (1, "2013-01-05", 1, "CLOSED"), (1, "2013-01-05", 1, "CLOSED"), (2, "2014-01-05", 1, "CLOSED"), (3, "?", 1, "CLOSED")),
        "order_items": spark.createDataFrame([(i, o, p, 1, 2.0, 2.0) for i, (o, p) in enumerate([(1, 1), (1, 2), (1, 3), (1, 3), (2, 3), (3, 1), (3, 2), (4, 1)])] * 2, schemas.ORDER_ITEMS),
        "products": spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "product_id long, product_category_id long"),
        "categories": spark.createDataFrame([(10, 1), (20, 1), (30, 2)], "category_id long, category_department_id long")})
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in report.collect()}
    assert rows[0, None, None, None] == (3, 7, 14.0)
    assert {k[1]: v for k, v in rows.items() if k[0] == 1} == {2013: (1, 4, 8.0), 2014: (1, 1, 2.0), None: (1, 2, 4.0)}
    assert {k[1:3]: v[0] for k, v in rows.items() if k[0] == 2} == {(2013, 1): 1, (2013, 2): 1, (2014, 2): 1, (None, 1): 1}
    assert len(rows) == 14 and rows[3, 2013, 2, 30] == (1, 2, 4.0)
    copied = [x for x in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in x]
    assert copied and not any("order_id" in x for x in copied)


def test_a_delivery_with_two_versions_needs_to_say_which_is_newer(spark, scratch):
    table, staging = f"{scratch}/orders", f"{scratch}/staging"
    known = orders(spark, (1, "2014-01-05", 1, "PENDING"), (2, "2014-01-06", 1, "PENDING"))
    order_store.merge_orders(spark, known, table, staging)
    versions = orders(spark, (1, "2014-01-05", 1, "CLOSED"), (1, "2014-01-05", 1, "CANCELED"), (1, "2014-01-05", 1, "CLOSED"))
    with pytest.raises(ValueError, match="several versions of order 1"):
        order_store.merge_orders(spark, versions, table, staging)
    numbered = versions.withColumn("version", F.when(F.col("order_status") == "CLOSED", 2).otherwise(1))
    merged = order_store.merge_orders(spark, numbered, table, staging, newest="version")
    assert {r.order_id: r.order_status for r in merged.collect()} == {1: "CLOSED", 2: "PENDING"} and merged.count() == 2
