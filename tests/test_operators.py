"""Custom operators against brute-force versions on small rows built here,
including a hot key and odd rows (ties, NULLs, zero-length spans)."""

from __future__ import annotations

import datetime as dt
import math
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.graph import connected_components
from cohortkit.operators.intervals import daily_occupancy, overlapping_pairs
from cohortkit.operators.ranking import top_k_per_group
from cohortkit.operators.regression import category_ols
from cohortkit.operators.report import histogram
from cohortkit.operators.sessions import session_starts
from cohortkit.operators.versions import pick_per_key

T0 = dt.datetime(2024, 3, 1, 0, 0)


def test_session_starts_match_sequential_scan(spark):
    rng = random.Random(7)
    rows = []
    for key, n in (("hot", 400), ("a", 30), ("b", 1)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 45, 90, 200]),
                              seconds=rng.choice([0, 1]))
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = {(r.k, r.ts, r.s) for r in session_starts(df, "k", "ts", 1800, out="s").collect()}
    expected = set()
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        start = prev = None
        for _, ts in group:
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            expected.add((key, ts, start))
            prev = ts
    assert got == expected


def test_overlapping_pairs_match_all_pairs(spark):
    rng = random.Random(3)
    spans = []
    for i in range(120):
        key = "hot" if i % 3 else f"p{i % 7}"
        s = T0 + dt.timedelta(hours=rng.randint(0, 24 * 10))
        e = s + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 24 * 6]))
        spans.append((key, f"e{i:03d}", s, e))
    spans.append(("hot", "touch1", T0, T0 + dt.timedelta(hours=1)))
    spans.append(("hot", "touch2", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)))
    df = spark.createDataFrame(spans, "k string, id string, s timestamp, e timestamp")
    got = {(r.k, r.id_a, r.id_b, round(r.overlap_minutes, 6))
           for r in overlapping_pairs(df, "k", "id", "s", "e").collect()}
    expected = set()
    for a, b in itertools.combinations(spans, 2):
        if a[0] == b[0] and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]:
            minutes = (min(a[3], b[3]) - max(a[2], b[2])).total_seconds() / 60
            expected.add((a[0], min(a[1], b[1]), max(a[1], b[1]), round(minutes, 6)))
    assert got == expected


def test_daily_occupancy_matches_day_scan(spark):
    rng = random.Random(5)
    stays = []
    for i in range(60):
        s = dt.datetime(2023, 12, 20) + dt.timedelta(hours=rng.randint(0, 24 * 40))
        stays.append((f"o{i % 3}", s, s + dt.timedelta(hours=rng.choice([0, 3, 30, 200]))))
    df = spark.createDataFrame(stays, "g string, s timestamp, e timestamp")
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    got = {(r.g, r.day, r.in_house) for r in daily_occupancy(df, "g", "s", "e", lo, hi).collect()}
    expected = {}
    for g, s, e in stays:
        day = lo
        while day <= hi:
            if s < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) and e >= dt.datetime.combine(day, dt.time()):
                expected[(g, day)] = expected.get((g, day), 0) + 1
            day += dt.timedelta(days=1)
    assert got == {(g, d, n) for (g, d), n in expected.items()}


def test_connected_components_match_union_find(spark):
    links = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"),
             ("f", "k4"), ("g", "k5"), ("a", "k6"), ("h", "k6")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefghz"], "id string")
    got = {r.id: r.component for r in connected_components(
        nodes, spark.createDataFrame(links, "id string, key string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "h": "a", "d": "d", "e": "e", "f": "e",
                   "g": "g", "z": "z"}


def test_long_chain_is_one_component(spark):
    rows = [(i, k) for i in range(300) for k in (i, i + 1)]
    got = connected_components(spark.range(302), spark.createDataFrame(rows, "id long, key long"))
    assert {r.component for r in got.where("id < 300").collect()} == {0}


def test_salted_top_k_equals_plain_ranking(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 2 else f"g{i % 5}", f"p{rng.randint(0, 300):03d}", rng.randint(1, 20))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, p string, n int").dropDuplicates(["g", "p"])
    order = [F.desc("n"), F.asc("p")]
    salted = {tuple(r) for r in top_k_per_group(df, ["g"], order, 5, salt_on=["p"]).collect()}
    plain = {tuple(r) for r in top_k_per_group(df, ["g"], order, 5).collect()}
    assert salted == plain and len(plain) == 30


def test_pick_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("x", None, 1), ("x", "a", 2), ("y", None, 3)],
                               "k string, v string, p int")
    got = {tuple(r) for r in pick_per_key(df, ["k"], ["v"], count_as="n").collect()}
    assert got == {("x", "a", 2, 2), ("y", None, 3, 1)}


def test_category_ols_matches_numpy(spark):
    rng = np.random.default_rng(1)
    classes = rng.choice(["ambulatory", "inpatient", "urgent"], 300)
    hours = rng.uniform(0, 50, 300)
    y = 10 + 2 * hours + np.where(classes == "inpatient", 100, 0) + rng.normal(0, 1, 300)
    df = spark.createDataFrame([(str(c), float(h), float(v)) for c, h, v in zip(classes, hours, y)],
                               "c string, h double, y double")
    got = dict(category_ols(df, "y", "h", "c", "ambulatory"))
    x = np.column_stack([np.ones(300), hours, classes == "inpatient", classes == "urgent"]).astype(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert [got["intercept"], got["h"], got["inpatient"], got["urgent"]] == pytest.approx(beta, rel=1e-6)


def test_category_ols_keeps_a_tiny_class_beside_a_huge_one(spark):
    from pyspark.sql import functions as F
    rows = spark.range(200_000).select(F.lit("ambulatory").alias("c"), (F.col("id") % 7 + 1e7).alias("h"),
                                       (2 * (F.col("id") % 7 + 1e7)).alias("y"))
    few = spark.createDataFrame([("rare", 1e7 + k, 2 * (1e7 + k) + 800) for k in range(5)], "c string, h double, y double")
    got = dict(category_ols(rows.union(few), "y", "h", "c", "ambulatory"))
    assert got["rare"] == pytest.approx(800, abs=1e-3) and got["h"] == pytest.approx(2, abs=1e-9)


def test_utc_day_in_any_session_time_zone(spark):
    import datetime as dt
    from cohortkit.functions.dates import utc_date
    df = spark.sql("SELECT timestamp_micros(n) AS t FROM VALUES (-1L), (0L), (86399999999L), (86400000000L) AS v(n)")
    days = [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [r.d for r in df.select(utc_date("t").alias("d")).collect()] == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_histogram_width_rule(spark):
    df = spark.createDataFrame([(v,) for v in [3, 3, 57, 99, -2]], "age long")
    rows = histogram(df, "age", max_bins=20).orderBy("bin_start").collect()
    assert [(r.bin_start, r.bin_end, r.n) for r in rows] == [(-10, 0, 1), (0, 10, 2), (50, 60, 1),
                                                             (90, 100, 1)]
    single = histogram(spark.createDataFrame([(7,)], "age long"), "age").collect()
    assert [(r.bin_start, r.bin_end, r.n) for r in single] == [(7, 8, 1)]


def test_lower_quantile_matches_sorting(spark):
    from cohortkit.operators.quantiles import lower_quantile
    rng = random.Random(13)
    rows = [("hot", float(rng.choice([1, 2, 2, 3, 30, 30, 30, 90]) + rng.choice([0, 0.5]))) for _ in range(5000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 9.0), ("ties", 4.0), ("ties", 4.0), ("ties", 4.0)]
    rows += [("wide", float(i)) for i in range(301)] + [("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", 0.5, out="m").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g and v is not None)
        expected[g] = values[max(math.ceil(len(values) * 0.5), 1) - 1]
    assert got == expected


def test_previous_row_matches_sequential_scan(spark):
    from cohortkit.operators.sessions import previous_row
    rng = random.Random(21)
    rows = []
    for key, n in (("hot", 300), ("a", 12), ("b", 1)):
        for i in range(n):
            ts = T0 + dt.timedelta(days=rng.randint(0, 400), hours=rng.choice([0, 0, 5]))
            rows.append((key, ts, f"{key}{i:04d}"))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string")
    got = {(r.k, r.id, r.prev_id, r.prev_ts) for r in
           previous_row(df, "k", ["ts", "id"], ["id", "ts"], chunk_ts="ts").collect()}
    expected = set()
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = (None, None)
        for _, ts, rid in ordered:
            expected.add((key, rid, prev[0], prev[1]))
            prev = (rid, ts)
    assert got == expected


def test_merge_versions_adds_counts_and_keeps_greatest(spark):
    from cohortkit.operators.versions import merge_versions
    first = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 5, "y")], "k string, t int, v string")
    current = merge_versions(None, first, ["k"], ["t"])
    second = spark.createDataFrame([("a", 3, "z"), ("c", 2, "w"), ("b", 4, "old")], "k string, t int, v string")
    merged = {tuple(r) for r in merge_versions(current, second, ["k"], ["t"]).collect()}
    assert merged == {("a", 3, "z", 3), ("b", 5, "y", 2), ("c", 2, "w", 1)}


def test_broadcast_only_below_the_counted_bound(spark):
    from cohortkit.operators.joins import broadcast_if_small
    small = spark.range(10)
    big = spark.range(10)
    hinted = broadcast_if_small(small, max_rows=10)
    plain = broadcast_if_small(big, max_rows=9)
    probe = spark.range(100).withColumnRenamed("id", "k")

    def plan(side):
        df = probe.join(side, probe["k"] == side["id"])
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(hinted).lower()
    assert "broadcast" not in plan(plain).lower()


def test_rows_without_a_group_are_a_group(spark):
    from cohortkit.operators.quantiles import lower_quantile
    from cohortkit.operators.regression import category_ols
    from cohortkit.operators.sessions import session_starts
    at = [dt.datetime(2024, 1, 1, 0, m) for m in (0, 10, 55)]
    rows = [(k, t, float(i)) for k in ("a", None) for i, t in enumerate(at)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    assert session_starts(df, "k", "ts", 1800, out="s").groupBy("k").agg(F.countDistinct("s").alias("n"), F.count("v").alias("rows")).orderBy("k").collect() \
        == [(None, 2, 3), ("a", 2, 3)]
    assert sorted((r.k or "", r.m) for r in lower_quantile(df, ["k"], "v", 0.5, out="m").collect()) == [("", 1.0), ("a", 1.0)]
    costs = spark.createDataFrame([(None, 1.0, 3.0), ("base", 2.0, 5.0), ("x", 1.0, 13.0), ("x", 2.0, 15.0)], "c string, h double, y double")
    assert dict(category_ols(costs, "y", "h", "c", "base")) == pytest.approx({"intercept": 1.0, "h": 2.0, "x": 10.0})
