"""Jobs follow their input files, time zones and declared columns; code and resistance reports.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import table_queries
from cohortkit.plans.followup import index_event_resistance
from cohortkit.plans.infection import SabCohort
from cohortkit.plans.reports import code_family_agreement
from cohortkit.sources.schemas import CLINICAL_TABLES, declared_struct
from cohortkit.sources.tables import ClinicalTables, SchemaMismatch

START = dt.datetime(2150, 1, 10)


def frames(spark, **given):
    """All ten tables, with the named columns of the given rows and NULL elsewhere."""
    out = {}
    for name in CLINICAL_TABLES:
        schema = declared_struct(name)
        if name == "microbiologyevents":
            schema = schema.add("ab_name", "string").add("interpretation", "string")
        rows = [tuple(row.get(f.name) for f in schema) for row in given.get(name, ())]
        out[name] = spark.createDataFrame(rows, schema)
    return out


def stay(n):
    return {"subject_id": n, "hadm_id": 100 + n, "admittime": START, "dischtime": START + dt.timedelta(days=9)}


def culture(n, hours=5, **more):
    return {"subject_id": n, "hadm_id": 100 + n, "charttime": START + dt.timedelta(hours=hours),
            "spec_type_desc": "BLOOD CULTURE", "org_name": "STAPH AUREUS"} | more


def test_new_files_show_in_the_same_session(spark, tmp_path):
    for name, df in frames(spark, admissions=[stay(1), stay(2)], microbiologyevents=[culture(1)]).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.early_onset_index(spark, str(tmp_path)).count() == 1
    frames(spark, microbiologyevents=[culture(2)])["microbiologyevents"].write.mode("append").parquet(f"{tmp_path}/microbiologyevents.parquet")
    assert jobs.early_onset_index(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_range_filter_ignores_the_session_zone(spark, zone):
    times = [dt.datetime(2151, 12, 31, 23, 59, 59), dt.datetime(2152, 1, 1), dt.datetime(2152, 12, 31, 23, 59, 59, 999999), dt.datetime(2153, 1, 1)]
    tables = frames(spark, admissions=[{"hadm_id": i, "admittime": t} for i, t in enumerate(times)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert {r["hadm_id"] for r in table_queries.between_filter(SabCohort(ClinicalTables(spark, frames=tables))).collect()} == {1, 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_or_mistyped_declared_columns_fail(spark):
    good = {name: df.select(*declared_struct(name).names) for name, df in frames(spark).items()}
    ClinicalTables(spark, frames=good).check()
    for name, df in good.items():
        last = df.columns[-1]
        for bad in (df.drop(last), df.withColumn(last, F.lit(True))):
            with pytest.raises(SchemaMismatch):
                ClinicalTables(spark, frames=good | {name: bad}).check()


def test_code_families(spark):
    def dx(n, code, version=10):
        return {"subject_id": n, "hadm_id": 100 + n, "icd_code": code, "icd_version": version}

    c = SabCohort(ClinicalTables(spark, frames=frames(
        spark, admissions=[stay(n) for n in range(1, 6)], microbiologyevents=[culture(n) for n in (1, 2, 3)],
        diagnoses_icd=[dx(1, "A410"), dx(1, "A410"), dx(2, "A41.02"), dx(3, "A410", 9), dx(4, " b956 "), dx(5, "A411")])))
    rows = {(r["code"], r["match"]): tuple(r)[2:] for r in code_family_agreement(c).collect()}
    assert len(rows) == 10
    assert rows["A410", "exact"] == (3, 1, 1, 1 / 3, 1.0)
    assert rows["A410", "family"] == (3, 2, 2, 2 / 3, 1.0)
    assert rows["B956", "exact"] == (3, 0, 0, 0.0, None)
    assert rows["any", "family"] == (3, 3, 2, 2 / 3, 2 / 3)


def test_resistance_of_the_index_culture(spark):
    def result(n, told, name="OXACILLIN", **more):
        return culture(n, ab_name=name, interpretation=told, **more)

    c = SabCohort(ClinicalTables(spark, frames=frames(
        spark, admissions=[stay(n) for n in range(1, 6)],
        microbiologyevents=[result(1, "S"), result(1, " r "), result(2, "S", " oxacillin"), result(2, None), result(3, "R", "PENICILLIN"),
                            result(4, "I"), culture(5), result(5, "R", hours=6)])))
    assert {r["subject_id"]: r["resistance"] for r in index_event_resistance(c).collect()} == {
        1: "Resistant", 2: "Susceptible", 3: "Not tested", 4: "Not tested", 5: "Not tested"}
