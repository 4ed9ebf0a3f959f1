"""Property tests: column rules against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.dates import strict_date
from cohortkit.functions.numbers import clean_number
from cohortkit.operators.report import bin_width

DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.isoformat()),
    st.from_regex(r"\A[0-9 ]{4}-[0-9]{1,2}-[0-9]{1,3}\Z"),
    st.text(alphabet="0123456789-/ T:", max_size=12),
)


def python_strict_date(text: str):
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
        return None
    if not text.isascii():
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_strict_date_matches_python(spark, texts):
    d = strict_date("t")
    rows = (spark.createDataFrame([(t,) for t in texts], "t string")
            .select("t", F.year(d).alias("y"), F.month(d).alias("m"), F.dayofmonth(d).alias("day"))
            .collect())
    for r in rows:
        if r.t.startswith("0000"):
            continue  # year zero exists in Spark's calendar but not in Python's
        expected = python_strict_date(r.t)
        got = None if r.y is None else (r.y, r.m, r.day)
        assert got == (None if expected is None else (expected.year, expected.month, expected.day)), r.t


NUMBER_TEXT = st.one_of(st.from_regex(r"\A-?[0-9]{1,6}(\.[0-9]{1,4})?\Z"),
                        st.text(alphabet="0123456789-., ebpmNa", max_size=8))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_clean_number_matches_python(spark, texts):
    import re
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_number("t").alias("v")).collect()
    for r in rows:
        expected = float(r.t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r.t) else None
        assert r.v == expected, r.t


def python_width(lo: int, hi: int, max_bins: int) -> int:
    k = 0
    while True:
        for m in (1, 2, 5):
            w = m * 10 ** k
            if math.floor(hi / w) - math.floor(lo / w) + 1 <= max_bins:
                return w
        k += 1


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(0, 10**6), st.integers(2, 40)),
                min_size=1, max_size=20))
def test_bin_width_matches_python(spark, cases):
    rows = [(lo, lo + span, bins) for lo, span, bins in cases]
    df = spark.createDataFrame(rows, "lo long, hi long, bins int")
    got = df.select("lo", "hi", "bins", *[
        F.when(F.col("bins") == b, bin_width(F.col("lo"), F.col("hi"), b)).alias(f"w{b}")
        for b in sorted({r[2] for r in rows})]).collect()
    for r in got:
        assert r[f"w{r.bins}"] == python_width(r.lo, r.hi, r.bins)
