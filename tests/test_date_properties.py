"""Tenure and elapsed days against plain-Python versions, on generated
timestamp pairs biased toward month ends, leap days and near-equal instants,
in either order."""

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.columns import tenure_months, whole_days


def _tenure(start, end):
    lo, hi = min(start, end), max(start, end)
    months = (hi.year - lo.year) * 12 + hi.month - lo.month
    if (hi.day, hi.time()) < (lo.day, lo.time()):
        months -= 1
    return -months if end < start else months


def _days(end, start):
    delta = end - start
    return delta.days if delta >= timedelta(0) else -((-delta).days)


def _instant(rnd):
    day = rnd.choice([1, 28, 29, 30, 31, rnd.randint(1, 31)])
    month, year = rnd.randint(1, 12), rnd.randint(2010, 2017)
    while True:
        try:
            base = datetime(year, month, day)
            break
        except ValueError:
            day -= 1
    return base + timedelta(microseconds=rnd.choice(
        [0, 1, 43_200_000_000, 86_399_999_999, rnd.randint(0, 86_399_999_999)]))


def _pairs(seed, n=400):
    rnd = random.Random(seed)
    pairs = []
    for _ in range(n):
        a = _instant(rnd)
        b = rnd.choice([_instant(rnd), a + timedelta(microseconds=rnd.choice([-1, 1])),
                        a + timedelta(days=rnd.choice([-31, 31, 186, 187]))])
        pairs.append((a, b))
    return pairs


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=2**32))
def test_tenure_and_days_match_python(spark, seed):
    df = spark.createDataFrame(_pairs(seed), "s timestamp_ntz, e timestamp_ntz")
    rows = df.select("s", "e", tenure_months(F.col("s"), F.col("e")).alias("age"),
                     whole_days(F.col("e"), F.col("s")).alias("days")).collect()
    for r in rows:
        assert r.age == _tenure(r.s, r.e), (r.s, r.e)
        assert r.days == _days(r.e, r.s), (r.s, r.e)
