"""Learned infection scores: better than the fixed code list, calibrated, and blind to a patient's own cultures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans.infection import SabCohort
from cohortkit.plans.scoring import code_infection_scores
from cohortkit.sources.tables import ClinicalTables


def ranked_right(rows, score):
    """Chance that a random infected stay scores above a random uninfected one; ties count half."""
    ill, well = ([score(r) for r in rows if r.infected == is_ill] for is_ill in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in ill for b in well) / (len(ill) * len(well))


def test_scores_rank_and_are_calibrated(spark, root):
    rows = jobs.code_infection_scores(spark, f"{root}/sf0.1").collect()
    infected = {r.hadm_id for r in jobs.subquery_reuse(spark, f"{root}/sf0.1").select("hadm_id").collect()}
    coded = {r.hadm_id for r in jobs.diagnosis_code_match(spark, f"{root}/sf0.1").collect()}
    assert len(rows) == len({r.hadm_id for r in rows}) and {r.hadm_id for r in rows if r.infected} == infected
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranked_right(rows, lambda r: r.score) > ranked_right(rows, lambda r: r.hadm_id in coded)
    assert sum(r.score for r in rows) == pytest.approx(sum(r.infected for r in rows), rel=0.2)


def test_own_cultures_have_no_say(spark, root):
    tables = ClinicalTables(spark, f"{root}/sf0.01")
    frames = {name: tables.table(name) for name in ("admissions", "microbiologyevents", "diagnoses_icd")}
    before = code_infection_scores(SabCohort(ClinicalTables(spark, frames=frames))).collect()
    patient = min(r.subject_id for r in before if r.infected)
    frames["microbiologyevents"] = frames["microbiologyevents"].filter(F.col("subject_id") != patient)
    after = {r.hadm_id: r for r in code_infection_scores(SabCohort(ClinicalTables(spark, frames=frames))).collect()}
    own = [r for r in before if r.subject_id == patient]
    assert any(r.infected for r in own) and not any(after[r.hadm_id].infected for r in own)
    assert [after[r.hadm_id].score for r in own] == pytest.approx([r.score for r in own], rel=1e-6)


def test_no_infected_stays(spark):
    empty = {"microbiologyevents": "subject_id long, hadm_id long, charttime timestamp_ntz, spec_type_desc string, org_name string",
             "diagnoses_icd": "subject_id long, hadm_id long, icd_code string, icd_version long"}
    frames = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    frames["admissions"] = spark.createDataFrame([(1, 5, None), (2, 6, None)], "subject_id long, hadm_id long, admittime timestamp_ntz")
    rows = code_infection_scores(SabCohort(ClinicalTables(spark, frames=frames))).collect()
    assert sorted(map(tuple, rows)) == [(5, 1, False, 0.0), (6, 2, False, 0.0)]
