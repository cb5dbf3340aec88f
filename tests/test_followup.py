"""Follow-up queries against their reference SQL, and the bucketed interval coverage
against a brute-force merge on built rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from cohortkit import jobs
from cohortkit.operators.temporal import interval_coverage
from cohortkit.plans import followup_sql
from tests.compare import assert_same
from tests.conftest import duckdb_over

CASES = {
    "culture_recurrence": followup_sql.CULTURE_RECURRENCE,
    "device_exposure": followup_sql.DEVICE_EXPOSURE,
    "device_days_before_index": followup_sql.DEVICE_DAYS_BEFORE_INDEX,
    "pre_culture_features": followup_sql.PRE_CULTURE_FEATURES,
    "excess_stay": followup_sql.EXCESS_STAY,
    "surgery_within_30_days": followup_sql.SURGERY_WITHIN_30_DAYS,
    "stated_definition_cohort": followup_sql.STATED_DEFINITION_COHORT,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, root):
    folder = f"{root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no table set at {folder}")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_followup_matches_sql(spark, dataset, name):
    folder, con = dataset
    assert_same(getattr(jobs, name)(spark, folder), con, CASES[name])


def _brute_coverage(rows):
    """Merge each key's valid closed intervals by sorting them; touching ones join."""
    by_key: dict[int, list[tuple[dt.datetime, dt.datetime]]] = {}
    for key, s, e in rows:
        if s is None or e is None or e < s:
            continue
        by_key.setdefault(key, []).append((s, e))
    out = {}
    for key, ivs in by_key.items():
        ivs.sort()
        merged: list[list[dt.datetime]] = []
        for s, e in ivs:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        us = sum((e - s) // dt.timedelta(microseconds=1) for s, e in merged)
        out[key] = (len(merged), us)
    return out


SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("s", T.TimestampNTZType()),
    T.StructField("e", T.TimestampNTZType()),
])


def test_interval_coverage_edge_cases(spark):
    day = dt.datetime(2150, 3, 1)
    h = dt.timedelta(hours=1)
    rows = [
        # one interval spanning three buckets, and a copy of it
        (1, day + 20 * h, day + 50 * h), (1, day + 20 * h, day + 50 * h),
        # touches the previous one exactly at its end: same episode
        (1, day + 50 * h, day + 52 * h),
        # ends exactly on a bucket boundary, next starts on it: one episode
        (2, day + 10 * h, day + 24 * h), (2, day + 24 * h, day + 30 * h),
        # a zero-length interval on a boundary, alone
        (3, day + 48 * h, day + 48 * h),
        # separate episodes in one bucket, and a gap of a second
        (4, day + 1 * h, day + 2 * h), (4, day + 3 * h, day + 4 * h),
        (4, day + 4 * h + dt.timedelta(seconds=1), day + 5 * h),
        # open-ended, written as the last day there is
        (6, day, dt.datetime(9999, 12, 31)), (6, day + 900 * h, day + 901 * h),
        # skipped: NULL end, end before start
        (5, day, None), (5, day + 5 * h, day + 4 * h),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.episodes, r.covered_us)
           for r in interval_coverage(df, ["k"], "s", "e", bucket_hours=24).collect()}
    assert got == _brute_coverage(rows)
    assert got[1][0] == 1 and got[2][0] == 1 and got[3] == (1, 0) and got[4][0] == 3
    assert 5 not in got


@pytest.mark.parametrize("bucket_hours", [1, 6, 24])
def test_interval_coverage_random(spark, bucket_hours):
    rng = random.Random(bucket_hours)
    base = dt.datetime(2151, 7, 14, 23)
    rows = []
    for _ in range(600):
        key = rng.randrange(8)
        start = base + dt.timedelta(minutes=rng.randrange(0, 20 * 24 * 60))
        length = dt.timedelta(minutes=rng.choice([0, 1, 30, 60, 600, 3000, 9000]),
                              seconds=rng.choice([0, 0, 17]))
        end = start + length if rng.random() > 0.05 else start - length
        rows.append((key, start, None if rng.random() < 0.02 else end))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r.episodes, r.covered_us)
           for r in interval_coverage(df, ["k"], "s", "e", bucket_hours=bucket_hours).collect()}
    assert got == _brute_coverage(rows)


def test_culture_recurrence_hand_built(spark):
    """Made-up cultures probing the edges: a culture exactly 14 days later does not
    count, one a minute later does even without an admission, other organisms and
    cultures without a time are ignored, and each index event of an admission is
    followed up on its own."""
    from cohortkit.plans.followup import culture_recurrence
    from cohortkit.plans.infection import SabCohort
    from cohortkit.sources.schemas import declared_struct
    from cohortkit.sources.tables import ClinicalTables

    def t(month, day, hour, minute=0, second=0):
        return dt.datetime(2150, month, day, hour, minute, second)

    blood, aureus, epi = "BLOOD CULTURE", "STAPH AUREUS COAG +", "STAPHYLOCOCCUS EPIDERMIDIS"
    admissions = [
        (1, 101, t(1, 10, 0), t(1, 20, 0)),
        (2, 102, t(1, 10, 0), t(1, 20, 0)),
        (2, 103, t(2, 1, 0), t(2, 5, 0)),
        (3, 104, t(1, 10, 0), t(1, 20, 0)),
        (5, 105, t(1, 10, 0), t(1, 20, 0)),
    ]
    cultures = [
        (1, 101, t(1, 10, 12), blood, aureus),
        (1, None, t(1, 24, 12), blood, aureus),        # exactly 14 days: not later
        (1, None, t(1, 24, 12, 0, 30), blood, epi),    # not S. aureus
        (1, None, t(1, 24, 12, 1), blood, aureus),     # the recurrence
        (2, 102, t(1, 13, 12), blood, aureus),         # late index event
        (2, 103, t(2, 1, 6), blood, aureus),           # early index of the next stay
        (3, 104, t(1, 10, 8), blood, aureus),
        (3, None, None, blood, aureus),                # no time
        (5, 105, t(1, 10, 10), blood, aureus),
        (5, 105, t(1, 13, 10), blood, aureus),
        (5, None, t(2, 25, 10), blood, aureus),
    ]
    frames = {
        "admissions": spark.createDataFrame(admissions, declared_struct("admissions")),
        "microbiologyevents": spark.createDataFrame(cultures, declared_struct("microbiologyevents")),
    }
    got = sorted(tuple(r) for r in culture_recurrence(
        SabCohort(ClinicalTables(spark, frames=frames))).collect())

    def hours(a, b):
        floor = dt.timedelta(hours=1)
        return (b - dt.datetime.min) // floor - (a - dt.datetime.min) // floor

    expected = sorted([
        (1, 101, t(1, 10, 12), "early", t(1, 24, 12, 1), hours(t(1, 10, 12), t(1, 24, 12, 1))),
        (2, 102, t(1, 13, 12), "late", t(2, 1, 6), hours(t(1, 13, 12), t(2, 1, 6))),
        (5, 105, t(1, 10, 10), "early", t(2, 25, 10), hours(t(1, 10, 10), t(2, 25, 10))),
        (5, 105, t(1, 13, 10), "late", t(2, 25, 10), hours(t(1, 13, 10), t(2, 25, 10))),
    ])
    assert got == expected
    assert expected[0][5] == 336
