"""SKU-list and device-log jobs on hand-built lines: edge cases, laws and brute-force checks."""

import itertools
import random
from collections import Counter

from tillroll.operators import sorted_joined, text_prefix
from tillroll.plans import devices, order_skus


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def pairs_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_explode_splits_like_the_jvm(spark):
    parsed = order_skus.explode_order_skus(lines(spark, ["1 a:b::", "2 a::b", "3 ::", "4 a extra", "5", "", "6 "]))
    assert pairs_of(parsed.rows) == Counter({("1", "a"): 1, ("1", "b"): 1, ("2", "a"): 1, ("2", ""): 1,
                                             ("2", "b"): 1, ("4", "a"): 1})
    assert sorted(r.value for r in parsed.quarantine.collect()) == ["", "5"]


def test_regroup_sorts_ids_as_text_and_merges_lines(spark):
    parsed = order_skus.explode_order_skus(lines(spark, ["2 b:a", "10 c", "2 a:z", "1 ::"]))
    got = [r.value for r in order_skus.regroup_order_skus(parsed.rows).collect()]
    assert got == ["10 c", "2 a:a:b:z"]


def test_invert_twice_gives_regroup(spark):
    rng = random.Random(5)
    raw = [f"{rng.randint(1, 40)} " + ":".join(f"sku{rng.randint(1, 12)}" for _ in range(rng.randint(1, 4)))
           for _ in range(200)]
    pairs = order_skus.explode_order_skus(lines(spark, raw)).rows
    inverted = order_skus.invert_order_skus(pairs)
    back = order_skus.explode_order_skus(inverted).rows.selectExpr("sku as order_id", "order_id as sku")
    assert [r.value for r in order_skus.regroup_order_skus(back).collect()] == \
        [r.value for r in order_skus.regroup_order_skus(pairs).collect()]
    assert pairs_of(order_skus.explode_order_skus(order_skus.regroup_order_skus(pairs)).rows) == pairs_of(pairs)


def test_bucketed_sorted_lists_equal_a_plain_sort(spark):
    rng = random.Random(11)
    # One hot key holds most values, as a popular SKU would.
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randint(1, 9)}", str(rng.randint(0, 5000)))
            for _ in range(3000)] + [("e", ""), ("e", ""), ("e", "0")]
    df = spark.createDataFrame(data, "k string, v string")
    got = {r.k: r.out for r in sorted_joined(df, "k", "v", ":", "out", bucket=text_prefix("v", 2)).collect()}
    expected = {}
    for k, v in data:
        expected.setdefault(k, []).append(v)
    assert got == {k: ":".join(sorted(vs)) for k, vs in expected.items()}


def test_sku_counts_and_pairs_match_brute_force(spark):
    rng = random.Random(2)
    raw = [f"{rng.randint(1, 30)} " + ":".join(rng.choice(["sku1", "sku2", "sku3", "sku4", "", "sku7", "sku7"])
                                               for _ in range(rng.randint(1, 5))) for _ in range(150)]
    pairs = order_skus.explode_order_skus(lines(spark, raw)).rows
    local = [(r.order_id, r.sku) for r in pairs.collect()]
    sets = {}
    for o, s in local:
        if s:
            sets.setdefault(o, set()).add(s)
    expected_pairs = Counter()
    for skus in sets.values():
        for a, b in itertools.combinations(sorted(skus), 2):
            expected_pairs[(a, b)] += 1
    got_pairs = {(r.sku_a, r.sku_b): r.orders for r in order_skus.sku_pair_counts(pairs).collect()}
    assert got_pairs == dict(expected_pairs)
    listings = Counter(s for _, s in local if s)
    got_counts = {r.sku: (r.listings, r.orders) for r in order_skus.sku_order_counts(pairs).collect()}
    assert got_counts == {s: (n, len({o for o, x in local if x == s})) for s, n in listings.items()}
    top = [(r.sku, r.approx_listings) for r in order_skus.top_skus(pairs, 2).collect()]
    assert top == [(s, float(n)) for s, n in sorted(listings.items(), key=lambda kv: (-kv[1], kv[0]))[:2]]


LOG = [
    "2014-02-03:04:05:06, Osprey 4000, dev-1, 12, 7, 44, 3, 90, 1, TRUE, enabled, enabled, 41.250000, -3.700000",
    '"2014-03-15:10:11:00, Heron P2A, dev-2, 1, 2, 3, 4, 5, 6, false, enabled, disabled, 37.8,-122.4"',
    "2014-03-15:10:12:00, Heron p2a, dev-2, 1, 2, 3, 4, 5, 6, FALSE, enabled, disabled, 37.8, -122.4",
    "2014-03-15:10:13:00, Wren K77L, dev-3, 1, 2, 3, 4, 5, 6, TRUE, enabled, disabled, 37.8, -122.4",
    "2014-03-15:10:14:00, Tarn  4000, dev-4000",
    "2014-03-15:10:15:00, Solo",
    "",
    "2014-02-30:10:15:00, Heron P2A, dev-5, 1, 2, 3, 4, 5, 6, TRUE, enabled, disabled, 37.8, -122.4",
    "2014-03-15:10:16:00, Heron P2A, dev-5, 1, 2, x, 4, 5, 6, TRUE, enabled, disabled, 37.8, -122.4",
]

BRANDS = [("P2A", "Heron"), ("4000", "Osprey"), ("K77LL", "Wren")]


def test_device_lines_parse_quoted_and_reject_short(spark):
    parsed = devices.parse_device_log(lines(spark, LOG))
    got = sorted((r.device_id, r.model) for r in parsed.rows.collect())
    assert ("dev-2", "Heron P2A") in got and ("dev-4000", "Tarn  4000") in got and len(got) == 7
    assert parsed.quarantine.count() == 2
    hits = sorted(r.device_id for r in devices.search_device_log(lines(spark, LOG), "4000").rows.collect())
    assert hits == ["dev-1", "dev-4000"]


def test_brand_lookup_is_exact_and_case_sensitive(spark):
    rows = devices.parse_device_log(lines(spark, LOG)).rows
    brands = spark.createDataFrame(BRANDS, "model_code string, brand string")
    got = {(r.model, r.model_code): r.brand for r in devices.lookup_brands(rows, brands).collect()}
    assert got[("Heron P2A", "P2A")] == "Heron"
    assert got[("Heron p2a", "p2a")] == "Record not found"
    assert got[("Wren K77L", "K77L")] == "Record not found"
    assert got[("Tarn  4000", " 4000")] == "Record not found"
    unknown = {r.model_code: r.lines for r in devices.unknown_model_codes(rows, brands).collect()}
    assert unknown == {"p2a": 1, "K77L": 1, " 4000": 1}


def test_typed_lines_need_fourteen_valid_fields(spark):
    parsed = devices.device_log_typed(lines(spark, LOG))
    typed = parsed.rows.collect()
    assert len(typed) == 4
    assert {r.flag for r in typed} == {True, False}
    reasons = sorted(r.reason for r in parsed.quarantine.collect())
    assert reasons == ["bad logged_at", "bad metric_3", "expected 14 fields, got 1", "expected 14 fields, got 2",
                       "expected 14 fields, got 3"]
    last = {r.device_id: (r.lines, r.last_model) for r in devices.device_last_seen(parsed.rows).collect()}
    assert last["dev-2"] == (2, "Heron p2a")


def test_approximate_distinct_devices_within_tolerance(spark):
    rows = [(f"m{i % 3}", f"d{i % 997}") for i in range(20000)]
    df = spark.createDataFrame(rows, "model string, device_id string")
    exact = {m: len({d for mm, d in rows if mm == m}) for m in {"m0", "m1", "m2"}}
    for r in devices.approx_devices_per_model(df).collect():
        assert abs(r.approx_devices - exact[r.model]) <= max(2, 0.05 * exact[r.model])


def test_large_orders_are_split_without_changing_pair_counts(spark):
    rng = random.Random(9)
    raw = ["1 " + ":".join(f"sku{i}" for i in range(60))]  # one order far above the split size
    raw += [f"{rng.randint(2, 20)} " + ":".join(f"sku{rng.randint(0, 70)}" for _ in range(rng.randint(1, 6)))
            for _ in range(80)]
    pairs = order_skus.explode_order_skus(lines(spark, raw)).rows
    split = {(r.sku_a, r.sku_b): r.orders for r in order_skus.sku_pair_counts(pairs, split_above=7).collect()}
    whole = {(r.sku_a, r.sku_b): r.orders for r in order_skus.sku_pair_counts(pairs, split_above=10_000).collect()}
    assert split == whole and len(whole) >= 60 * 59 // 2


def test_sessions_break_only_after_gaps_longer_than_the_limit(spark):
    import datetime as dt
    base = dt.datetime(2014, 3, 1, 10, 0, 0)
    times = {"hot": [base + dt.timedelta(seconds=s) for s in range(0, 3600, 7)]  # one busy device
             + [base + dt.timedelta(seconds=3598 + 1800), base + dt.timedelta(seconds=3598 + 1800 + 1801)],
             "quiet": [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60, seconds=1)]}
    rows = [(t, d) for d, ts in times.items() for t in ts]
    typed = spark.createDataFrame(rows, "logged_at timestamp_ntz, device_id string")
    got = sorted((r.device_id, r.session_start, r.lines) for r in devices.device_sessions(typed).collect())
    hot_first = len(times["hot"]) - 1
    assert got == [("hot", base, hot_first), ("hot", base + dt.timedelta(seconds=3598 + 1800 + 1801), 1),
                   ("quiet", base, 2), ("quiet", base + dt.timedelta(minutes=60, seconds=1), 1)]


def test_rows_and_quarantine_written_in_one_pass_match_the_split_form(spark, scratch):
    from tillroll.sinks.files import write_rows_and_quarantine
    from tillroll.functions.devicelog import FIELDS
    df = lines(spark, LOG)
    rows, bad = write_rows_and_quarantine(devices.device_log_typed_tagged(df), FIELDS, f"{scratch}/typed")
    split = devices.device_log_typed(df)
    assert pairs_of(rows) == pairs_of(split.rows)
    assert pairs_of(bad) == pairs_of(split.quarantine)
    rows, bad = write_rows_and_quarantine(devices.parse_device_log_tagged(df), ["value", "device_id", "model"],
                                          f"{scratch}/p")
    parsed = devices.parse_device_log(df)
    assert pairs_of(rows) == pairs_of(parsed.rows)
    assert pairs_of(bad) == pairs_of(parsed.quarantine)
    # Nothing matches: both outputs read back empty instead of failing.
    rows, bad = write_rows_and_quarantine(devices.search_device_log_tagged(df, "no such text"), ["device_id"],
                                          f"{scratch}/none")
    assert rows.count() == 0 and bad.count() == 0


def test_model_changes_inside_and_across_minutes(spark):
    import datetime as dt
    t0 = dt.datetime(2014, 3, 1, 10, 0, 0)
    rows = [(t0, "d", "A"), (t0 + dt.timedelta(seconds=10), "d", "A"), (t0 + dt.timedelta(seconds=20), "d", "B"),
            (t0 + dt.timedelta(seconds=70), "d", "C"), (t0 + dt.timedelta(minutes=5), "d", "C"),
            (t0 + dt.timedelta(minutes=5), "d", "B"), (t0, "e", "A")]
    typed = spark.createDataFrame(rows, "logged_at timestamp_ntz, device_id string, model string")
    got = sorted(tuple(r) for r in devices.device_model_changes(typed).collect())
    assert got == [("d", t0 + dt.timedelta(seconds=20), "A", "B"), ("d", t0 + dt.timedelta(seconds=70), "B", "C"),
                   ("d", t0 + dt.timedelta(minutes=5), "B", "C"), ("d", t0 + dt.timedelta(minutes=5), "C", "B")]


def test_tagged_explode_and_lookup_match_the_split_forms(spark, scratch):
    from tillroll.sinks.files import write_rows_and_quarantine
    raw = lines(spark, ["1 a:b::", "2 a::b", "3 ::", "4 a extra", "5", "", "6 ", "7 a:a"])
    rows, bad = write_rows_and_quarantine(order_skus.explode_order_skus_tagged(raw), ["order_id", "sku"],
                                          f"{scratch}/x")
    split = order_skus.explode_order_skus(raw)
    assert pairs_of(rows) == pairs_of(split.rows)
    assert pairs_of(bad) == pairs_of(split.quarantine)
    brands = spark.createDataFrame(BRANDS, "model_code string, brand string")
    log = lines(spark, LOG)
    cols = ["device_id", "model", "model_code", "brand"]
    rows, bad = write_rows_and_quarantine(devices.lookup_brands_tagged(log, brands), cols, f"{scratch}/l")
    expected = devices.lookup_brands(devices.parse_device_log(log).rows, brands)
    assert pairs_of(rows) == pairs_of(expected)
    assert bad.count() == 2


def test_device_windows_do_not_depend_on_session_time_zone(spark):
    import datetime as dt
    # 02:30 does not exist on 2014-03-09 in Los Angeles; it must stay an hour apart from 03:30.
    rows = [(dt.datetime(2014, 3, 9, 2, 30), "d", "A"), (dt.datetime(2014, 3, 9, 3, 30), "d", "B")]
    typed = spark.createDataFrame(rows, "logged_at timestamp_ntz, device_id string, model string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        sessions = devices.device_sessions(typed).count()
        changes = [tuple(r) for r in devices.device_model_changes(typed).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sessions == 2
    assert changes == [("d", dt.datetime(2014, 3, 9, 3, 30), "A", "B")]
