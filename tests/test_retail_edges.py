"""Retail jobs on small hand-built tables with the tricky rows each job must get right."""

import datetime as dt

from tillroll import schemas
from tillroll.plans import exports, retail
from tillroll.sinks.files import write_delimited


def customers(spark, rows):
    full = [(i, f, l, None, "XXXXXXXXX", None, city, state, zipc) for i, f, l, city, state, zipc in rows]
    return spark.createDataFrame(full, schemas.CUSTOMERS)


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def items(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS)


def values(df, col="value"):
    return sorted(r[col] for r in df.collect())


def test_customer_names_keep_exact_state_and_skip_null_last_name(spark):
    df = customers(spark, [(1, "Ann", None, "LA", "CA", "1"), (2, "Bo", "Li", "LA", "ca", "1"),
                           (3, "Cy", "Wu", "LA", "CA ", "1"), (4, "Di", "Xu", "LA", None, "1"),
                           (5, "Ann", "Lee", "LA", "CA", "1"), (6, "Ann", "Lee", "SF", "CA", "1")])
    assert values(retail.customer_names_in_state(df)) == ["Ann", "Ann Lee", "Ann Lee"]


def test_epoch_date_renders_in_utc(spark):
    df = spark.createDataFrame([(1, 1374735600999, 3, "COMPLETE"), (2, -1, 3, "COMPLETE")], schemas.ORDERS_EPOCH)
    got = {r.order_id: r.order_date for r in retail.orders_with_status(df).collect()}
    assert got == {1: "2013-07-25", 2: "1969-12-31"}


def test_tsv_export_keeps_zip_zeros_and_untyped_id_becomes_null(spark, scratch):
    # Made-up customers written as a tab-separated export, one with a non-numeric id.
    text = spark.createDataFrame([("7", "Ana", "Ruiz", "e", "XXXXXXXXX", "1 Main\tSt", "Caguas", "PR", "00725"),
                                  ("x", "Bea", None, "e", "XXXXXXXXX", "2 \"Oak\"", "Caguas", "PR", "00727"),
                                  ("9", "Cal", "Diaz", "e", "XXXXXXXXX", "", "caguas", "PR", "00729")],
                                 [f.name for f in schemas.CUSTOMERS.fields])
    write_delimited(text, f"{scratch}/in", "\t")
    got = exports.customers_in_city(spark, f"{scratch}/in", f"{scratch}/out").orderBy("customer_zipcode").collect()
    assert [(r.customer_id, r.customer_zipcode, r.customer_street, r.customer_lname) for r in got] == [
        (7, "00725", "1 Main\tSt", "Ruiz"), (None, "00727", '2 "Oak"', None)]


def test_delimited_line_skips_null_field(spark):
    df = spark.createDataFrame([(1, None, "Golf"), (2, 3, "Tennis & 'Racket'")], schemas.CATEGORIES)
    assert values(retail.categories_as_delimited(df)) == ["1\tGolf", "2\t3\tTennis & 'Racket'"]


def test_price_threshold_is_strict_and_null_never_passes(spark):
    df = spark.createDataFrame([(1, 1, "a", None, 1000.0, None), (2, 1, "b", "", 1000.01, None),
                                (3, 1, "c", None, None, None)], schemas.PRODUCTS)
    assert [r.product_id for r in retail.products_above_price(df).collect()] == [2]


def test_year_bounds_are_inclusive_and_junk_never_matches(spark):
    df = orders(spark, [(1, "2012-12-31 23:59:59.0", 1, "C"), (2, "2013-01-01 00:00:00.0", 1, "C"),
                        (3, "2013-12-31 23:59:59.0", 1, "C"), (4, "2014-01-01 00:00:00.0", 1, "C"),
                        (5, "2013-02-30 00:00:00.0", 1, "C"), (6, "junk", 1, "C")])
    assert sorted(r.order_id for r in retail.orders_in_year(df).collect()) == [2, 3]


def test_month_needs_status_and_month(spark):
    july = 1372636800000  # 2013-07-01 00:00 UTC
    df = spark.createDataFrame([(1, july, 1, "PENDING"), (2, july, 1, "PENDING_PAYMENT"), (3, july, 1, "Pending"),
                                (4, july - 1, 1, "PENDING"), (5, july, 1, "PENDING")], schemas.ORDERS_EPOCH)
    assert len(retail.orders_in_month(df).collect()) == 2
    assert len(retail.orders_status_or_month(df).collect()) == 5


def test_name_patterns_are_case_sensitive(spark):
    names = ["Rich", "Richard", "McRich", "richard", "Richard ", "Ulrich", "Aldrich", " Rich"]
    df = customers(spark, [(i, n, "X", "c", "s", "z") for i, n in enumerate(names)])
    assert sorted(r.customer_fname for r in retail.customers_named_like(df).collect()) == ["Rich", "Richard", "Richard "]
    assert sorted(r.customer_fname for r in retail.customers_name_suffix(df).collect()) == [" Rich", "McRich", "Rich"]


def test_frequent_customers_count_per_id_once_per_order(spark):
    cust = customers(spark, [(1, "Mary", "Smith", "c", "s", "z"), (2, "Mary", "Smith", "c", "s", "z"),
                             (3, "maria", "Smith", "c", "s", "z")])
    rows = [(10 + i, "2013-01-01 00:00:00.0", 1, "COMPLETE") for i in range(5)]
    rows += [(20 + i, "2013-01-01 00:00:00.0", 2, None) for i in range(6)]
    rows += [(20, "2013-01-01 00:00:00.0", 2, None)]  # a re-delivered copy
    rows += [(40 + i, "2013-01-01 00:00:00.0", 3, "COMPLETE") for i in range(9)]
    got = retail.frequent_customers(cust, orders(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("Mary", "Smith", 6)]


def test_category_stats_compare_numbers_and_keep_namesake_categories(spark):
    cats = spark.createDataFrame([(1, 1, "Accessories"), (2, 2, "Accessories"), (3, 3, "Empty"), (4, 4, "Nulls")],
                                 schemas.CATEGORIES)
    prods = spark.createDataFrame([(1, 1, "a", None, 9.5, None), (2, 1, "b", None, 10.5, None),
                                   (3, 2, "c", None, 0.125, None), (4, 4, "d", None, None, None),
                                   (5, 99, "e", None, 5.0, None)], schemas.PRODUCTS)
    got = sorted(tuple(r) for r in retail.category_price_stats(prods, cats).collect())
    assert got == [("Accessories", 0.13, 0.13, 0.13), ("Accessories", 10.5, 9.5, 10.0), ("Nulls", None, None, None)]
    fmt = {r.category_name + str(r.max_price): tuple(r)
           for r in retail.category_price_stats_formatted(prods, cats).collect()}
    assert fmt["Accessories0.12"] == ("Accessories", "0.12", "0.12", "0.12")


def test_top_products_break_ties_by_lower_id(spark):
    cats = spark.createDataFrame([(1, 1, "Accessories"), (2, 1, "Other")], schemas.CATEGORIES)
    prods = spark.createDataFrame([(i, 1 if i < 8 else 2, f"p{i}", None, 1.0, None) for i in range(1, 10)],
                                  schemas.PRODUCTS)
    revenue = {1: 50.0, 2: 40.0, 3: 30.0, 4: 20.0, 5: 10.0, 6: 10.0, 7: 10.004, 9: 99.0}
    it = items(spark, [(i, i, p, 1, r, r) for i, (p, r) in enumerate(revenue.items())] + [(0, 0, 1, 1, 50.0, 50.0)])
    got = [tuple(r) for r in retail.top_products_by_revenue(cats, prods, it).collect()]
    assert got == [("Accessories", "p1", 50.0), ("Accessories", "p2", 40.0), ("Accessories", "p3", 30.0),
                   ("Accessories", "p4", 20.0), ("Accessories", "p5", 10.0)]


def test_large_orders_are_strictly_above_threshold_per_order(spark):
    cust = customers(spark, [(1, "Ann", "Lee", "c", "s", "z")])
    o = orders(spark, [(1, "2014-01-01 00:00:00.0", 1, "COMPLETE"), (2, "2014-01-01 00:00:00.0", 1, "COMPLETE"),
                       (3, "2014-01-01 00:00:00.0", 1, "COMPLETE"), (4, "2014-01-01 00:00:00.0", 1, "COMPLETE"),
                       (5, "2014-01-01 00:00:00.0", 1, "CLOSED"), (6, "2014-01-01 00:00:00.0", 2, "COMPLETE")])
    it = items(spark, [(1, 1, 1, 1, 300.0, 300.0), (2, 2, 1, 1, 500.0, 500.0), (3, 3, 1, 1, 600.0, 600.0),
                       (4, 4, 1, 1, 300.0, 300.0), (5, 4, 1, 1, 300.0, 300.0), (5, 4, 1, 1, 300.0, 300.0),
                       (6, 4, 1, 1, None, 1.0), (7, 5, 1, 1, 900.0, 900.0), (8, 6, 1, 1, 900.0, 900.0)])
    got = sorted(tuple(r) for r in retail.large_orders(cust, o, it).collect())
    assert got == [("Ann", "Lee", 600.0), ("Ann", "Lee", 600.0)]


def test_exact_sums_do_not_drift(spark):
    it = items(spark, [(i, 1, 1, 1, 0.1, 0.1) for i in range(10)] + [(99, 2, 1, 1, 1.005, 1.005)])
    got = {r.product_id: r.revenue for r in retail.product_units_sold(it).collect()}
    assert got == {1: 2.01}
    per_order = {r.order_id: r.revenue for r in retail.item_totals_per_order(it).collect()}
    assert str(per_order[1]).startswith("1.0000")


def test_late_entered_orders_compare_with_all_smaller_ids(spark):
    o = orders(spark, [(1, "2013-01-05 00:00:00.0", 1, "C"), (2, "2013-01-03 00:00:00.0", 1, "C"),
                       (3, "2013-01-06 00:00:00.0", 1, "C"), (4, "2013-01-06 00:00:00.0", 1, "C"),
                       (5, "2013-01-01 00:00:00.0", 1, "C"), (5, "2013-01-01 00:00:00.0", 1, "C")])
    got = sorted(tuple(r) for r in retail.late_entered_orders(o).collect())
    assert got == [(2, "2013-01-03", 2), (5, "2013-01-01", 5)]


def test_running_max_matches_brute_force(spark):
    import random
    rng = random.Random(3)
    ids = rng.sample(range(1, 100_000), 500)
    rows = [(i, rng.randint(0, 1000)) for i in ids]
    from tillroll.operators import max_of_smaller_ids
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r.id: r.m for r in max_of_smaller_ids(df, "id", "v", "m", ranges=7).collect()}
    for i, _ in rows:
        smaller = [v for j, v in rows if j < i]
        assert got[i] == (max(smaller) if smaller else None)


def test_subtotal_check_flags_null_and_off_by_more_than_half_a_cent(spark):
    it = items(spark, [(1, 1, 1, 3, 5.97, 1.99), (2, 1, 1, 3, 5.98, 1.99), (3, 1, 1, 1, None, 2.0),
                       (4, 1, 1, 2, 2.01, 1.005), (4, 1, 1, 2, 2.01, 1.005)])
    got = sorted((r.order_item_id, r.expected_subtotal) for r in retail.order_item_subtotal_check(it).collect())
    assert got == [(2, 5.97), (3, 2.0)]


def test_orphans_flag_each_missing_reference(spark):
    o = orders(spark, [(1, "2013-01-01 00:00:00.0", 1, "C")])
    p = spark.createDataFrame([(7, 1, "p", None, 1.0, None)], schemas.PRODUCTS)
    it = items(spark, [(1, 1, 7, 1, 1.0, 1.0), (2, 2, 7, 1, 1.0, 1.0), (3, 1, 8, 1, 1.0, 1.0),
                       (4, 2, 8, 1, 1.0, 1.0)])
    got = sorted(tuple(r) for r in retail.orphan_order_items(it, o, p).collect())
    assert got == [(2, 2, 7, True, False), (3, 1, 8, False, True), (4, 2, 8, True, True)]


def test_enriched_lines_keep_items_with_missing_references(spark):
    o = orders(spark, [(1, "2013-07-02 00:00:00.0", 42, "COMPLETE")])
    it = items(spark, [(1, 1, 7, 2, 2.0, 1.0), (2, 1, 8, 1, 1.0, 1.0), (3, 9, 7, 1, 1.0, 1.0)])
    cust = customers(spark, [(5, "A", "B", "c", "PR", "z")])
    p = spark.createDataFrame([(7, 99, "p7", None, 1.0, None)], schemas.PRODUCTS)
    cats = spark.createDataFrame([(1, 1, "c1")], schemas.CATEGORIES)
    got = sorted(tuple(r) for r in retail.order_lines_enriched(o, it, cust, p, cats).collect())
    assert got == [(1, 1, dt.date(2013, 7, 2), "2013-07", "COMPLETE", None, None, 7, "p7", None, None, 2, 1.0, 2.0),
                   (2, 1, dt.date(2013, 7, 2), "2013-07", "COMPLETE", None, None, None, None, None, None, 1, 1.0, 1.0)]


def test_order_sku_lines_follow_item_id_order_and_explode_back(spark):
    from tillroll.plans import order_skus
    it = items(spark, [(3, 10, 7, 1, 1.0, 1.0), (1, 10, 9, 1, 1.0, 1.0), (2, 10, 7, 1, 1.0, 1.0),
                       (2, 10, 7, 1, 1.0, 1.0), (5, 2, 1, 1, 1.0, 1.0)])
    lines = retail.order_sku_lines_from_items(it)
    assert sorted(tuple(r) for r in lines.collect()) == [(2, "2 sku1"), (10, "10 sku9:sku7:sku7")]
    pairs = order_skus.explode_order_skus(lines.select("value")).rows
    assert pairs.count() == 4


def test_monthly_revenue_counts_orders_without_items(spark):
    o = orders(spark, [(1, "2013-07-02 00:00:00.0", 1, "COMPLETE"), (2, "2013-07-09 00:00:00.0", 1, "COMPLETE"),
                       (2, "2013-07-09 00:00:00.0", 1, "COMPLETE")])
    it = items(spark, [(1, 1, 7, 2, 2.5, 1.25), (2, 1, 8, 1, None, 1.0), (3, 5, 8, 1, 9.0, 9.0)])
    got = [tuple(r) for r in retail.monthly_revenue(o, it).collect()]
    assert got == [("2013-07", "COMPLETE", 2, 2, 2.5)]


def test_dates_do_not_depend_on_session_time_zone(spark):
    df = orders(spark, [(1, "2013-07-25 00:00:00.0", 1, "C")])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        epoch = retail.orders_epoch(df).collect()[0].order_date
        rendered = retail.orders_with_status(retail.orders_epoch(df), "C").collect()[0].order_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == 1374710400000 and rendered == "2013-07-25"


def test_customers_without_a_valid_order_date_are_scored_too(spark):
    who = customers(spark, [(i, "Ann", None, "LA", "CA", "1") for i in (1, 2, 3)])
    bought = orders(spark, [(1, "2014-01-05 00:00:00.0", 1, "CLOSED"), (2, "soon", 2, "CLOSED"), (3, "soon", 2, "CLOSED")])
    got = {r.customer_id: r for r in retail.customer_rfm_scores(who, bought, items(spark, [(1, 1, 7, 1, 5.0, 5.0)])).collect()}
    assert set(got) == {1, 2} and got[2].days_since is None and got[2].orders == 2
    assert got[2].recency_score == 1 < got[1].recency_score and got[1].days_since == 0
