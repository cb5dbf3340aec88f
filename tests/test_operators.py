"""Temporal operators against brute-force Python versions on generated timelines.

Timelines are small and made up for the test; they include ties, NULL keys, NULL times,
repeated rows and one key holding most rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.temporal import (
    calendar_window_join,
    hour_band_join,
    interval_join,
    next_later_time,
)

BASE = dt.datetime(2150, 1, 1)


def _hour_index(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1)).days * 24 + t.hour


def _events(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice([1, 1, 1, 1, 2, 3, None])
        minutes = rng.choice([0, 30, 59, 60, 61, 1439, 1440, 2880]) + rng.randrange(0, 6000, 30)
        t = BASE + dt.timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1]))
        rows.append((key, None if rng.random() < 0.03 else t, rng.choice([80.0, 99.9, 100.0, 130.0, None])))
    rows += rows[:20]
    return rows


SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("v", T.DoubleType()),
])


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_hours", [1, 24, 240])
def test_next_later_time_matches_brute_force(spark, seed, bucket_hours):
    rows = _events(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    low, normal = F.col("v") < 100, F.col("v") >= 100
    got = {(r.k, r.t): r.next_time for r in
           next_later_time(df, ["k"], "t", low, normal, bucket_hours=bucket_hours).collect()}
    want = {}
    valid = [(k, t, v) for k, t, v in rows if k is not None and t is not None and v is not None]
    for k, t, v in valid:
        if v < 100:
            later = [t2 for k2, t2, v2 in valid if k2 == k and v2 >= 100 and t2 > t]
            if later:
                want[(k, t)] = min(later)
    assert got == want


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(7)
    points = [(i, rng.choice([1, 1, 2]), BASE + dt.timedelta(hours=rng.randrange(0, 200)))
              for i in range(120)]
    intervals = []
    for j in range(60):
        start = BASE + dt.timedelta(hours=rng.randrange(0, 200))
        length = rng.choice([-5, 0, 1, 23, 24, 25, 100])
        end = None if rng.random() < 0.1 else start + dt.timedelta(hours=length)
        intervals.append((j, rng.choice([1, 2, 2]), start, end))
    intervals.append((60, 1, BASE + dt.timedelta(hours=100), dt.datetime(9999, 12, 31)))  # open-ended
    p = spark.createDataFrame(points, "pid long, k long, t timestamp_ntz")
    i = spark.createDataFrame(intervals, "iid long, k long, s timestamp_ntz, e timestamp_ntz")
    for bucket in (None, 1, 24):
        got = sorted((r.pid, r.iid) for r in
                     interval_join(p, i, ["k"], "t", "s", "e", bucket_hours=bucket).collect())
        want = sorted((pid, iid) for pid, k, t in points for iid, k2, s, e in intervals
                      if k == k2 and e is not None and s <= t <= e)
        assert got == want


def test_hour_band_join_matches_brute_force(spark):
    rng = random.Random(11)
    left = [(i, rng.choice([1, 2]), BASE + dt.timedelta(minutes=rng.randrange(0, 9000)))
            for i in range(80)]
    right = [(j, rng.choice([1, 2]), BASE + dt.timedelta(minutes=rng.randrange(0, 9000)))
             for j in range(80)]
    lf = spark.createDataFrame(left, "lid long, k long, a timestamp_ntz")
    rf = spark.createDataFrame(right, "rid long, k long, b timestamp_ntz")
    got = sorted((r.lid, r.rid, r.h) for r in
                 hour_band_join(lf, rf, ["k"], "a", "b", 48, hours_col="h").collect())
    want = sorted((lid, rid, _hour_index(b) - _hour_index(a)) for lid, k, a in left
                  for rid, k2, b in right
                  if k == k2 and abs(_hour_index(b) - _hour_index(a)) <= 48)
    assert got == want


def test_calendar_window_join_matches_brute_force(spark):
    rng = random.Random(5)
    left = [(i, rng.choice([1, 2]), dt.datetime(2151, 12, 27) + dt.timedelta(minutes=rng.randrange(0, 20000)))
            for i in range(50)]
    right = [(j, rng.choice([1, 2]), dt.datetime(2151, 12, 27) + dt.timedelta(minutes=rng.randrange(0, 20000)))
             for j in range(70)]
    lf = spark.createDataFrame(left, "lid long, k long, a timestamp_ntz")
    rf = spark.createDataFrame(right, "rid long, k long, b timestamp_ntz")
    got = sorted((r.lid, r.rid, r.d) for r in
                 calendar_window_join(lf, rf, ["k"], "a", "b", 3, 3, offset_col="d").collect())
    want = sorted((lid, rid, (b.date() - a.date()).days) for lid, k, a in left
                  for rid, k2, b in right if k == k2 and abs((b.date() - a.date()).days) <= 3)
    assert got == want


def test_next_later_time_property(spark):
    """Generated timelines (made up for the test): the bucketed as-of equals the theta
    join with MIN for any bucket width, ties and repeated rows included."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 400),
                    st.sampled_from([90.0, 100.0, 110.0]))

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, max_size=40), st.sampled_from([1, 3, 48]))
    def check(rows, bucket_hours):
        events = [(k, BASE + dt.timedelta(minutes=15 * m), v) for k, m, v in rows]
        df = spark.createDataFrame(events, SCHEMA)
        got = {(r.k, r.t): r.next_time for r in next_later_time(
            df, ["k"], "t", F.col("v") < 100, F.col("v") >= 100,
            bucket_hours=bucket_hours).collect()}
        want = {}
        for k, tm, v in events:
            if v < 100:
                later = [t2 for k2, t2, v2 in events if k2 == k and v2 >= 100 and t2 > tm]
                if later:
                    want[(k, tm)] = min(later)
        assert got == want

    check()
