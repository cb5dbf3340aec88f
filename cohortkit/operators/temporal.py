"""Temporal operators: interval, band and calendar-window joins, and the as-of step.

Every join here has an equality key (patient, admission, ...) plus a time condition. When
both sides can hold many rows per key, a plain equi-join would build every pair inside a
key and one busy key would land in a single task. These operators add a time bucket to
the equality key instead: the side with the window is expanded to the few buckets the
window touches, the other side keeps one bucket per row, and the exact time test runs
after the join. A key with a third of all rows is then spread over as many tasks as it
has buckets, and no pair outside neighbouring buckets is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.timeops import (
    calendar_date,
    epoch_day,
    epoch_hour,
    epoch_micros,
    hour_boundaries,
    minute_boundaries,
    time_bucket,
)

_BUCKET = "_time_bucket"

# Buckets that intervals may overlap and still be listed under each of them.
MOST_BUCKETS = 128

# Default width of the time buckets that split a key's timeline across tasks.
DEFAULT_BUCKET_HOURS = 24


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str],
                  point_time: str, start: str, end: str,
                  bucket_hours: int | None = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Pairs of a point and an interval of the same key with start <= time <= end.

    Both bounds are closed. A NULL bound never matches and an interval that ends before
    it starts matches nothing. With bucket_hours, an interval is listed once for each bucket
    it overlaps, and each matching pair is formed exactly once. If any interval overlaps more than
    MOST_BUCKETS, as open-ended ones do, only buckets in which the key has a point are
    listed, for which the points are read a second time; a look at the intervals tells. Use
    bucket_hours=None when the point side has at most a few rows per key.
    """
    keys = list(keys)
    iv = intervals.filter(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))
    )
    pts = points.filter(F.col(point_time).isNotNull())
    inside = F.col(point_time).between(F.col(start), F.col(end))
    if bucket_hours is None:
        return pts.join(iv, keys, "inner").filter(inside)
    pts = pts.withColumn(_BUCKET, time_bucket(point_time, bucket_hours))
    first, last = time_bucket(start, bucket_hours), time_bucket(end, bucket_hours)
    if iv.filter(last - first >= MOST_BUCKETS).isEmpty():
        listed = iv.withColumn(_BUCKET, F.explode(F.sequence(first, last)))
        return pts.join(listed, keys + [_BUCKET], "inner").filter(inside).drop(_BUCKET)
    # One row per key: its buckets with points, one number each.
    filled = pts.groupBy(*keys).agg(F.collect_set(_BUCKET).alias("_filled"))
    iv = (iv.withColumn("_first", first).withColumn("_last", last).join(filled, keys, "inner")
          .withColumn(_BUCKET, F.explode(F.filter("_filled", lambda b: b.between(F.col("_first"), F.col("_last")))))
          .drop("_filled", "_first", "_last"))
    return pts.join(iv, keys + [_BUCKET], "inner").filter(inside).drop(_BUCKET)


def hour_band_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   left_time: str, right_time: str, max_hours: int,
                   hours_col: str | None = None) -> DataFrame:
    """Pairs of the same key whose hour boundaries from left_time to right_time lie in
    [-max_hours, max_hours]; optionally keep the signed count as hours_col.

    The left side is listed under each calendar day its window touches (at most
    max_hours / 12 + 2 days), the right side under its own day.
    """
    keys = list(keys)
    lh = epoch_hour(left_time)
    lo_day = F.floor((lh - F.lit(max_hours)) / F.lit(24)).cast("long")
    hi_day = F.floor((lh + F.lit(max_hours)) / F.lit(24)).cast("long")
    lft = (left.filter(F.col(left_time).isNotNull())
           .withColumn(_BUCKET, F.explode(F.sequence(lo_day, hi_day))))
    rgt = right.filter(F.col(right_time).isNotNull()).withColumn(_BUCKET, epoch_day(right_time))
    gap = hour_boundaries(left_time, right_time)
    out = lft.join(rgt, keys + [_BUCKET], "inner").filter(F.abs(gap) <= F.lit(max_hours))
    if hours_col:
        out = out.withColumn(hours_col, gap)
    return out.drop(_BUCKET)


def calendar_window_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         left_time: str, right_time: str, days_before: int,
                         days_after: int, offset_col: str | None = None) -> DataFrame:
    """Pairs of the same key whose right calendar date lies within days_before to
    days_after of the left calendar date, inclusive.

    Each left row is listed under its window's dates, so the join is an equality on
    (keys, date) and a busy key spreads over its dates.
    """
    keys = list(keys)
    offsets = F.sequence(F.lit(-days_before), F.lit(days_after))
    lft = (left.filter(F.col(left_time).isNotNull())
           .withColumn("_offset", F.explode(offsets))
           .withColumn(_BUCKET, F.date_add(calendar_date(left_time), F.col("_offset"))))
    rgt = right.filter(F.col(right_time).isNotNull()).withColumn(_BUCKET, calendar_date(right_time))
    out = lft.join(rgt, keys + [_BUCKET], "inner")
    if offset_col:
        out = out.withColumn(offset_col, F.col("_offset").cast("int"))
    return out.drop(_BUCKET, "_offset")


def next_later_time(events: DataFrame, keys: Sequence[str], time_col: str,
                    source: Column, target: Column, out_col: str = "next_time",
                    bucket_hours: int = DEFAULT_BUCKET_HOURS, keep_open: bool = False) -> DataFrame:
    """For each distinct (keys, time) holding a source event, the earliest strictly later
    time of the same key holding a target event.

    Output columns: keys, time_col, out_col. Times with no later target give no row, or one
    with a NULL out_col with keep_open. A target at the same instant does not count, and a
    time holding both kinds is still a source time. Instead of pairing every source with
    every later target (quadratic per key), each key's timeline is cut into time buckets: a
    running minimum over each bucket, in descending time, finds the next target inside the
    bucket, and a running minimum over the per-bucket first targets finds the next one in
    any later bucket. The only window over a whole key runs on one row per bucket.
    """
    keys = list(keys)
    micros = "_t_us"
    present = F.col(time_col).isNotNull()
    for key in keys:
        present = present & F.col(key).isNotNull()
    # One shuffle by (key, bucket). Both branches below read every column of `ev`, so the
    # planner reuses this exchange and the input is scanned and shuffled once.
    ev = (events.filter(present)
          .select(*keys, time_col,
                  F.coalesce(source, F.lit(False)).alias("_src"),
                  F.coalesce(target, F.lit(False)).alias("_tgt"))
          .filter(F.col("_src") | F.col("_tgt"))
          .withColumn(_BUCKET, time_bucket(time_col, bucket_hours))
          # Never NULL here; stated so both branches carry the filter the join implies.
          .filter(F.col(_BUCKET).isNotNull())
          .repartition(*keys, _BUCKET))
    target_time = F.when(F.col("_tgt"), F.col(time_col))
    in_bucket = (Window.partitionBy(*keys, _BUCKET).orderBy(F.col(micros).desc())
                 .rangeBetween(Window.unboundedPreceding, -1))
    next_in = (ev.withColumn(micros, epoch_micros(time_col))
               .withColumn("_next_in", F.min(target_time).over(in_bucket)))
    sources = (next_in.filter(F.col("_src"))
               .groupBy(*keys, _BUCKET, time_col)
               .agg(F.min("_next_in").alias("_next_in")))

    # One row per (key, bucket) with its first target; a running minimum over later
    # buckets gives the next target beyond a bucket. Only buckets holding a source
    # need the result.
    per_bucket = ev.groupBy(*keys, _BUCKET).agg(F.min(target_time).alias("_first_tgt"),
                                                F.bool_or("_src").alias("_has_src"))
    later = (Window.partitionBy(*keys).orderBy(F.col(_BUCKET).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = (per_bucket.withColumn("_next_out", F.min("_first_tgt").over(later))
                  .filter(F.col("_has_src"))
                  .select(*keys, _BUCKET, "_next_out"))
    found = (sources.join(per_bucket, keys + [_BUCKET], "inner")
             .select(*keys, time_col,
                     F.coalesce(F.col("_next_in"), F.col("_next_out")).alias(out_col)))
    return found if keep_open else found.filter(F.col(out_col).isNotNull())


def time_to_recovery(readings: DataFrame, keys: Sequence[str], time_col: str,
                     is_low_col: str, low_col: str = "low_time",
                     recovery_col: str = "recovery_time",
                     duration_col: str = "duration_min",
                     bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Next normal reading after each distinct low reading time, and the minute
    boundaries between them. Low times that never recover give no row."""
    low = F.col(is_low_col)
    nxt = next_later_time(readings, keys, time_col, low, ~low, recovery_col, bucket_hours)
    return (nxt.withColumnRenamed(time_col, low_col)
            .withColumn(duration_col, minute_boundaries(low_col, recovery_col)))


def interval_coverage(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                      bucket_hours: int = DEFAULT_BUCKET_HOURS,
                      episodes_col: str = "episodes",
                      covered_col: str = "covered_us") -> DataFrame:
    """Per key, the number of merged episodes of its closed intervals and the time they
    cover in microseconds, overlapping or touching intervals counted once.

    Intervals with a NULL bound or an end before the start are skipped, as are rows with a
    NULL key. Instead of one sort over a key's whole timeline, each interval is sorted among
    those that start in the same time bucket. How far earlier ones reach is a running
    maximum inside the bucket and another over one row per bucket, so an interval stays one
    row however long it lasts. It adds the time beyond that reach, and opens an episode if
    it starts after it. Keys without a valid interval give no row.
    """
    keys = list(keys)
    width = F.lit(int(bucket_hours) * 3_600_000_000)
    iv = (intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                           & (F.col(end) >= F.col(start)))
          .select(*keys, epoch_micros(start).alias("_s_us"), epoch_micros(end).alias("_e_us"))
          .withColumn(_BUCKET, F.floor(F.col("_s_us") / width).cast("long")))
    before = (Window.unboundedPreceding, -1)
    per_bucket = iv.groupBy(*keys, _BUCKET).agg(F.max("_e_us").alias("_top"))
    per_bucket = per_bucket.select(*keys, _BUCKET, F.max("_top").over(
        Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(*before)).alias("_carried"))
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy("_s_us", "_e_us").rowsBetween(*before)
    reach = F.greatest(F.col("_reach"), F.col("_carried"))  # NULL only for the key's first interval
    return (iv.withColumn("_reach", F.max("_e_us").over(in_bucket))
            .join(per_bucket, keys + [_BUCKET], "inner")
            .select(*keys, "_s_us", "_e_us", reach.alias("_reach"))
            .groupBy(*keys).agg(
                F.count(F.when(F.col("_reach").isNull() | (F.col("_s_us") > F.col("_reach")), 1)).alias(episodes_col),
                F.sum(F.greatest(F.lit(0), F.col("_e_us") - F.greatest("_s_us", "_reach"))).cast("long")
                .alias(covered_col)))
