"""Incremental jobs on small arrivals made up for the test."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from cohortkit.sources.schemas import declared_struct
from cohortkit.streaming.culture_index import read_culture_index, start_culture_index_stream
from cohortkit.streaming.merge import CohortStore
from cohortkit.streaming.recovery import read_recovery, start_recovery_stream


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, day, hour, minute)


def fresh(spark, purpose: str) -> str:
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{purpose}-{uuid.uuid4().hex}"


def land(spark, rows, schema, folder: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_late_earlier_culture_replaces_the_index(spark):
    root = fresh(spark, "culture-index")
    admissions = spark.createDataFrame([(1, 11, t(10, 0), t(20, 0))], declared_struct("admissions"))
    schema = "subject_id long, hadm_id long, charttime timestamp_ntz, spec_type_desc string, org_name string"

    def run():
        q = start_culture_index_stream(spark, f"{root}/landing/*", admissions, f"{root}/out",
                                       f"{root}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
        return {(r.onset, r.sab_time) for r in read_culture_index(spark, f"{root}/out").collect()}

    land(spark, [(1, 11, t(14, 0), "BLOOD CULTURE", "STAPH AUREUS"),
                 (1, 11, t(11, 0), "BLOOD CULTURE", "STAPH AUREUS")], schema, f"{root}/landing/a")
    assert run() == {("late", t(14, 0)), ("early", t(11, 0))}
    # Arrives later, charted earlier: replaces both answers; a repeat changes nothing.
    land(spark, [(1, 11, t(13, 0), "BLOOD CULTURE", "STAPH AUREUS"),
                 (1, 11, t(10, 0, 30), "BLOOD CULTURE", "STAPH AUREUS"),
                 (1, 11, t(13, 0), "BLOOD CULTURE", "STAPH AUREUS")], schema, f"{root}/landing/b")
    assert run() == {("late", t(13, 0)), ("early", t(10, 0, 30))}


def test_late_readings_shorten_and_add_recoveries(spark):
    root = fresh(spark, "recovery")
    d_items = spark.createDataFrame([(200, "Arterial Blood Pressure systolic")], declared_struct("d_items"))
    schema = "subject_id long, hadm_id long, itemid long, charttime timestamp_ntz, valuenum double"

    def run():
        q = start_recovery_stream(spark, f"{root}/landing/*", d_items, f"{root}/store",
                                  f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
        return {(r.low_time, r.recovery_time, r.duration_min)
                for r in read_recovery(spark, f"{root}/out").collect()}

    land(spark, [(1, 11, 200, t(12, 10), 90.0), (1, 11, 200, t(12, 14), 120.0)],
         schema, f"{root}/landing/a")
    assert run() == {(t(12, 10), t(12, 14), 240)}
    # A normal reading charted in between arrives late and shortens the answer; a late
    # low reading adds a row.
    land(spark, [(1, 11, 200, t(12, 11), 101.0), (1, 11, 200, t(12, 13), 80.0)],
         schema, f"{root}/landing/b")
    assert run() == {(t(12, 10), t(12, 11), 60), (t(12, 13), t(12, 14), 60)}


def test_alerts_stand_without_later_readings_and_read_points_once(spark, tmp_path):
    from cohortkit.streaming.alerts import alerts_for

    schema = "subject_id long, hadm_id long, charttime timestamp_ntz, has_low boolean"
    # Made-up readings: spells without end, ended soon, ended late, a repeated time that is
    # low and normal at once, and rows without a patient or an admission.
    spark.createDataFrame([
        (1, 11, t(10, 8), True), (1, 11, t(12, 8), True),
        (2, 12, t(10, 8), True), (2, 12, t(10, 8, 59), False),
        (3, 13, t(10, 8), True), (3, 13, t(10, 8), False), (3, 13, t(11, 9), False), (3, 13, t(11, 10), True),
        (None, 14, t(10, 8), True), (4, None, t(10, 8), True), (5, 15, t(10, 8), None),
    ], schema).write.parquet(str(tmp_path / "points"))
    found = alerts_for(spark.read.parquet(str(tmp_path / "points")))
    assert sorted((r.hadm_id, r.spell_start, r.alert_time) for r in found.collect()) == [
        (11, t(10, 8), t(10, 9)), (13, t(10, 8), t(10, 9)), (13, t(11, 10), t(11, 11))]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_touched_readings_are_joined_and_shuffled_once(spark):
    from cohortkit.streaming.recovery import apply_readings, recovery_for

    root, plans = fresh(spark, "recovery-once"), []
    items = spark.createDataFrame([(200,)], "itemid long")
    schema = "subject_id long, hadm_id long, itemid long, charttime timestamp_ntz, valuenum double"

    def answer(points, params):
        found = recovery_for(points, params)
        found.collect()
        plans.append(found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return found

    # Made-up readings; those without an admission are stored, but have no recovery.
    for batch, rows in enumerate([
        [(1, 11, 200, t(12, 10), 90.0), (1, 11, 200, t(12, 14), 120.0), (2, 12, 200, t(12, 10), 90.0)],
        [(1, 11, 200, t(12, 11), 101.0), (None, None, 200, t(12, 10), 90.0), (None, None, 200, t(12, 11), 120.0)],
        [],
    ]):
        apply_readings(spark, spark.createDataFrame(rows, schema), batch, items, 100, f"{root}/store",
                       f"{root}/out", answer=answer)
    assert [tuple(r) for r in read_recovery(spark, f"{root}/out").collect()] == [(1, 11, t(12, 10), t(12, 11), 60)]
    assert any("ReusedExchange" in line and "REPARTITION_BY_COL" in line for line in plans[1].splitlines()), plans[1]


def test_merge_moves_an_event_from_community_to_hospital(spark):
    store = CohortStore(spark, fresh(spark, "merge"))

    def frames(**rows):
        return {name: spark.createDataFrame(r, declared_struct(name)) for name, r in rows.items()}

    first = frames(
        admissions=[(1, 11, t(10, 0), t(20, 0))],
        microbiologyevents=[(1, 11, t(10, 12), "BLOOD CULTURE", "STAPH AUREUS")],
        d_items=[(100, "Arterial Line"), (200, "Arterial Blood Pressure systolic")],
        chartevents=[(1, 11, 200, t(10, 11, 30), 90.0), (1, 11, 200, t(10, 13, 30), 110.0)],
    )
    store.apply(0, first)
    assert [r.sab_type for r in store.read().collect()] == ["Community-Acquired"]
    # A device in place at the culture arrives: the community row is deleted and a
    # hospital row (the culture lies in a sustained low spell) is inserted.
    second = frames(procedureevents=[(1, 11, 100, t(10, 6), t(10, 18), "Invasive Lines")])
    counts = store.apply(1, second).collect()[0]
    rows = store.read().collect()
    assert [(r.sab_type, r.presence_of_device) for r in rows] == [("Hospital-Acquired", "Yes")]
    assert (counts.inserted, counts.deleted) == (1, 1)
    assert store.apply(1, second) is None
    assert store.read().filter(F.col("sab_type") == "Hospital-Acquired").count() == 1


def test_merge_new_device_item_reaches_other_patients(spark):
    store = CohortStore(spark, fresh(spark, "merge-device"))

    def frames(**rows):
        return {name: spark.createDataFrame(r, declared_struct(name)) for name, r in rows.items()}

    store.apply(0, frames(
        admissions=[(2, 12, t(10, 0), t(20, 0)), (3, 13, t(10, 0), t(20, 0))],
        microbiologyevents=[(2, 12, t(10, 12), "BLOOD CULTURE", "STAPH AUREUS")],
        d_items=[(5, "Tunnelled Line"), (200, "Arterial Blood Pressure systolic")],
        procedureevents=[(2, 12, 5, t(10, 6), t(10, 18), "Procedures")],
    ))
    assert [r.sab_type for r in store.read().collect()] == ["Community-Acquired"]
    # Patient 3's row files item 5 under a device category: item 5 becomes a device,
    # so patient 2's culture now meets the device criterion and leaves the community set.
    counts = store.apply(1, frames(procedureevents=[(3, 13, 5, t(11, 0), t(11, 2), "Dialysis")]))
    assert counts.collect()[0].deleted == 1
    assert store.read().count() == 0


def test_folder_table_rewrites_touched_folders_only(spark, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from cohortkit.streaming.store import FolderTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = FolderTable(spark, str(tmp_path / "t"), schema, (F.col("k") % 4).cast("int"))

    def rows(*found):
        return spark.createDataFrame(list(found), schema)

    assert table.read().count() == 0
    table.commit(rows((1, "a"), (2, "b"), (6, "c")), 0, [1, 2])
    table.commit(rows((5, "d")), 1, [1])
    table.commit(rows(), 2, [])
    assert sorted(map(tuple, table.read().collect())) == [(2, "b"), (5, "d"), (6, "c")]
    assert sorted(map(tuple, table.read([1, 3]).collect())) == [(5, "d")]
    table.commit(rows(), 3, [2])
    assert [tuple(r) for r in table.read().collect()] == [(5, "d")]
    assert table.log.applied(2) and not table.log.applied(4)


def test_commit_log_opens_few_files_after_many_batches(spark, tmp_path, monkeypatch):
    from cohortkit.streaming import store

    monkeypatch.setattr(store, "SUMMARY_EVERY", 3)
    log = store.CommitLog(spark, str(tmp_path / "t"))
    assert log.records() == [] and not log.applied(0)
    for batch in range(8):
        log.append(batch, f"a{batch}", f"b{batch}")
        assert len(log._live_folders()) <= 3
    log.append(7, "again")  # a batch that ran twice
    assert log.records() == sorted([(b, f"{k}{b}") for b in range(8) for k in "ab"] + [(7, "again")])
    assert log.applied(0) and log.applied(7) and not log.applied(8)
