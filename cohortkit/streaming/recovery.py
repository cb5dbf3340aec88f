"""Time to recovery from low systolic pressure, kept current as readings stream in.

Readings may arrive long after their chart time, so a late normal reading can shorten an
earlier answer and a late low reading can add one. Each micro-batch appends its systolic
points to an accumulated store, then recomputes time to recovery only for the admissions
the batch touched (with the bucketed as-of operator, so a busy admission still spreads
over many tasks) and rewrites the folders of the result that hold these admissions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.text import contains_all
from cohortkit.functions.timeops import minute_boundaries
from cohortkit.operators.concepts import bounded_broadcast
from cohortkit.operators.temporal import next_later_time
from cohortkit.plans.params import DEFAULT_PARAMS, PhenotypeParams
from cohortkit.session import durable
from cohortkit.sources.schemas import KNOWN
from cohortkit.sources.tables import size_in_memory
from cohortkit.streaming.store import AppendTable, FolderTable

ADMISSION = ["subject_id", "hadm_id"]

# The point store is split into this many folders by a hash of the admission, so a batch
# rereads only the folders of the admissions it touched.
STORE_BUCKETS = 256

POINT_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("charttime", T.TimestampNTZType()),
    T.StructField("has_low", T.BooleanType()),
    T.StructField("has_normal", T.BooleanType()),
    T.StructField("adm_bucket", T.IntegerType()),
])

RECOVERY_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("low_time", T.TimestampNTZType()),
    T.StructField("recovery_time", T.TimestampNTZType()),
    T.StructField("duration_min", T.LongType()),
])

_READING_COLUMNS = ["subject_id", "hadm_id", "itemid", "charttime", "valuenum"]


def admission_bucket() -> Column:
    return F.pmod(F.xxhash64(*ADMISSION), F.lit(STORE_BUCKETS)).cast("int")


def result_table(spark: SparkSession, output_root: str, schema: T.StructType = RECOVERY_SCHEMA) -> FolderTable:
    """The stored result, in the same folders as the points."""
    return FolderTable(spark, output_root, schema, admission_bucket())


def reading_stream_schema() -> T.StructType:
    known = KNOWN["chartevents"]
    return T.StructType([T.StructField(c, known[c]) for c in _READING_COLUMNS])


def systolic_points(readings: DataFrame, systolic_items: DataFrame, items_bound: int,
                    params: PhenotypeParams = DEFAULT_PARAMS) -> DataFrame:
    """Readings of systolic items reduced to one row per (admission, time) with flags."""
    kept = (readings.join(bounded_broadcast(systolic_items, items_bound), "itemid", "left_semi")
            .filter(F.col("valuenum").isNotNull() & F.col("charttime").isNotNull()))
    low = F.col("valuenum") < F.lit(params.low_systolic_below)
    return kept.groupBy(*ADMISSION, "charttime").agg(
        F.bool_or(low).alias("has_low"), F.bool_or(~low).alias("has_normal"),
    ).withColumn("adm_bucket", admission_bucket())


def recovery_for(points: DataFrame, params: PhenotypeParams = DEFAULT_PARAMS) -> DataFrame:
    nxt = next_later_time(points, ADMISSION, "charttime", F.col("has_low"), F.col("has_normal"),
                          "recovery_time", bucket_hours=params.time_bucket_hours)
    return nxt.select(*ADMISSION, F.col("charttime").alias("low_time"), "recovery_time",
                      minute_boundaries("charttime", "recovery_time").alias("duration_min"))


def apply_readings(spark: SparkSession, batch: DataFrame, batch_id: int, systolic_items: DataFrame,
                   items_bound: int, store_root: str, output_root: str,
                   params: PhenotypeParams = DEFAULT_PARAMS,
                   answer: Callable[[DataFrame, PhenotypeParams], DataFrame] = recovery_for,
                   schema: T.StructType = RECOVERY_SCHEMA) -> None:
    """Fold one batch of readings into the store and refresh the touched admissions: `answer`
    gives their rows of the result, in the columns of `schema`, from all their points."""
    store = AppendTable(spark, f"{store_root}/points", POINT_SCHEMA, partition_by="adm_bucket")
    result = result_table(spark, output_root, schema)
    if result.log.applied(batch_id):
        return
    # A replayed batch carries the same rows, so its touched admissions are the same too.
    batch_points = systolic_points(batch, systolic_items, items_bound, params).persist()
    try:
        store.append(batch_points, batch_id)
        # Written down, since Spark doesn't share a shuffle between branches that read
        # persisted rows: each branch of `answer` would join and shuffle all points anew.
        touched = durable(batch_points.select(*ADMISSION, "adm_bucket").distinct())
    finally:
        batch_points.unpersist()
    # At most STORE_BUCKETS small integers: the folders this batch can affect.
    buckets = [r.adm_bucket for r in touched.select("adm_bucket").distinct().collect()]
    admissions = touched.select(*ADMISSION)
    points = (store.read().filter(F.col("adm_bucket").isin(buckets))
              .join(admissions, ADMISSION, "left_semi"))
    refreshed = answer(points, params)
    kept = result.read(buckets).join(admissions, ADMISSION, "left_anti")
    result.commit(kept.unionByName(refreshed), batch_id, buckets)


def start_recovery_stream(spark: SparkSession, source_path: str, d_items: DataFrame,
                          work_root: str, output_root: str, checkpoint_dir: str,
                          params: PhenotypeParams = DEFAULT_PARAMS,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          answer: Callable[[DataFrame, PhenotypeParams], DataFrame] = recovery_for,
                          schema: T.StructType = RECOVERY_SCHEMA) -> StreamingQuery:
    """Start the stream over chart files under source_path (a folder or glob)."""
    items = (d_items.filter(contains_all("label", params.systolic_label_words))
             .select("itemid").distinct())
    items_bound = size_in_memory(d_items.select("itemid")).first()["n"]
    reader = spark.readStream.schema(reading_stream_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    readings = reader.parquet(source_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_readings(spark, batch, batch_id, items, items_bound, work_root, output_root, params,
                       answer, schema)

    writer = (readings.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_recovery(spark: SparkSession, output_root: str) -> DataFrame:
    return result_table(spark, output_root).read()
