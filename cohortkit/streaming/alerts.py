"""Alerts for low systolic pressure that lasts, kept current as readings stream in.

A spell of low readings raises an alert unless a normal reading follows soon enough. That
also holds for a spell after which nothing was read, so no later reading has to arrive to
raise it. Readings may come days late: each batch refreshes the alerts of the admissions it
touched from all their readings, which withdraws or moves alerts that late ones disprove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.timeops import minute_boundaries
from cohortkit.operators.temporal import next_later_time
from cohortkit.plans.params import DEFAULT_PARAMS, PhenotypeParams
from cohortkit.streaming.recovery import ADMISSION, result_table, start_recovery_stream

ALERT_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("spell_start", T.TimestampNTZType()),
    T.StructField("alert_time", T.TimestampNTZType()),
])


def alerts_for(points: DataFrame, params: PhenotypeParams = DEFAULT_PARAMS) -> DataFrame:
    """Alerts of the admissions whose systolic points (ADMISSION, charttime, has_low) are given.

    A time is low if any reading there is. Low times up to the same next normal time make a
    spell, and so do those that no normal time follows.
    """
    times = (points.filter(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull())
             .groupBy(*ADMISSION, "charttime").agg(F.bool_or("has_low").alias("low")))
    low = F.col("low")
    spells = (next_later_time(times, ADMISSION, "charttime", low, ~low, "normal_time",
                              params.time_bucket_hours, keep_open=True)
              .groupBy(*ADMISSION, "normal_time").agg(F.min("charttime").alias("spell_start")))
    lasted = minute_boundaries("spell_start", "normal_time") >= F.lit(params.min_hypotension_min)
    wait = F.make_dt_interval(mins=F.lit(params.min_hypotension_min))
    return (spells.filter(F.col("normal_time").isNull() | lasted)
            .select(*ADMISSION, "spell_start", (F.col("spell_start") + wait).alias("alert_time")))


def start_alert_stream(spark: SparkSession, source_path: str, d_items: DataFrame, work_root: str, output_root: str,
                       checkpoint_dir: str, params: PhenotypeParams = DEFAULT_PARAMS, **how) -> StreamingQuery:
    """Start the stream over chart files under source_path; it takes the options of `start_recovery_stream`."""
    return start_recovery_stream(spark, source_path, d_items, work_root, output_root, checkpoint_dir, params,
                                 answer=alerts_for, schema=ALERT_SCHEMA, **how)


def read_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    return result_table(spark, output_root, ALERT_SCHEMA).read()
