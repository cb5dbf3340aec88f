"""Boundary differences and day shifts, under two session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.timeops import add_days, hour_boundaries, minute_boundaries

CASES = [
    ("MINUTE", "2024-01-01 00:00:30", "2024-01-03 00:01:10", 2881),
    ("MINUTE", "2150-01-01 00:00:30", "2150-01-01 01:00:10", 60),
    ("MINUTE", "2024-03-10 01:30:00", "2024-03-10 02:30:00", 60),
    ("HOUR", "2024-01-01 10:50:00", "2024-01-03 11:10:00", 49),
    ("HOUR", "2024-01-03 11:10:00", "2024-01-01 10:50:00", -49),
    ("HOUR", "2024-01-01 10:00:00", "2024-01-03 10:59:00", 48),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_boundaries_are_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(u, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), n)
                for u, a, b, n in CASES]
        df = spark.createDataFrame(rows, "unit string, a timestamp_ntz, b timestamp_ntz, n long")
        out = df.select("unit", "n", minute_boundaries("a", "b").alias("m"),
                        hour_boundaries("a", "b").alias("h")).collect()
        for r in out:
            assert (r.m if r.unit == "MINUTE" else r.h) == r.n
        shifted = spark.createDataFrame([(dt.datetime(2024, 3, 9, 2, 30, 15),)], "a timestamp_ntz") \
            .select(add_days("a", 1).alias("b")).collect()[0].b
        assert shifted == dt.datetime(2024, 3, 10, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cohort_is_the_same_in_two_zones(spark, root):
    from cohortkit import jobs

    folder = f"{root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(map(tuple, jobs.infection_cohort(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = sorted(map(tuple, jobs.infection_cohort(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == ny


def test_null_times_give_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2150, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(minute_boundaries("a", "b").alias("m"), F.lit(1).alias("x")).collect()[0]
    assert r.m is None
