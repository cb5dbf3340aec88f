"""Surveillance and outcome reports against their reference SQL, and matched controls
against going down the whole list of pairs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cohortkit import jobs
from cohortkit.plans import outcomes, outcomes_sql
from cohortkit.plans.infection import SabCohort
from cohortkit.plans.surveillance import first_isolates, infection_rate_monthly
from cohortkit.sources.schemas import declared_struct
from cohortkit.sources.tables import ClinicalTables
from tests.compare import assert_same
from tests.conftest import duckdb_over

CASES = {
    "infection_rate_monthly": outcomes_sql.INFECTION_RATE_MONTHLY,
    "first_isolates": outcomes_sql.FIRST_ISOLATES,
    "antibiogram_rollup": outcomes_sql.ANTIBIOGRAM_ROLLUP,
    "survival_after_infection": outcomes_sql.SURVIVAL_AFTER_INFECTION,
    "care_sequence": outcomes_sql.CARE_SEQUENCE,
    "pressure_burden": outcomes_sql.PRESSURE_BURDEN,
    "hourly_vital_course": outcomes_sql.HOURLY_VITAL_COURSE,
    "outbreak_clusters": outcomes_sql.OUTBREAK_CLUSTERS,
    "cohort_baseline_table": outcomes_sql.COHORT_BASELINE_TABLE,
    "broken_records_audit": outcomes_sql.BROKEN_RECORDS_AUDIT,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, root):
    folder = f"{root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no table set at {folder}")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, dataset, name):
    folder, con = dataset
    assert_same(getattr(jobs, name)(spark, folder), con, CASES[name])


def best_pairs(cases, controls, per_case):
    """Pairs taken in order from the whole sorted list. cases: (subject, hadm, type, admitted, needed);
    controls: (subject, hadm, type, admitted, lasted)."""
    pairs = sorted((abs(a[3] - b[3]), a[1], b[1]) for a in cases for b in controls
                   if a[2] == b[2] and a[0] != b[0] and b[4] >= a[4])
    used, taken = set(), {}
    for gap, case, control in pairs:
        if control not in used and len(taken.setdefault(case, [])) < per_case:
            used.add(control)
            taken[case].append((control, gap))
    return sorted((case, control, gap) for case, found in taken.items() for control, gap in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matched_controls_of_the_tables(spark, root, scale):
    c = SabCohort(ClinicalTables(spark, f"{root}/{scale}"))
    infected = outcomes.infections_in_stay(c).filter("sab_type = 'Hospital-Acquired'").collect()
    positive = {r.hadm_id for r in c.positive_cultures(()).collect()}
    stays = c.tables.table("admissions", ["subject_id", "hadm_id", "admission_type", "admittime", "dischtime"]).distinct().collect()
    cases = {(r.subject_id, r.hadm_id, r.admission_type, r.admittime, r.sab_time - r.admittime) for r in infected}
    controls = {(r.subject_id, r.hadm_id, r.admission_type, r.admittime, r.dischtime - r.admittime) for r in stays
                if r.hadm_id not in positive and r.dischtime >= r.admittime}
    found = outcomes.matched_controls(c).collect()
    assert sorted((r.hadm_id, r.control_hadm_id, round(r.gap_days, 9)) for r in found) == [
        (case, control, round(gap / dt.timedelta(days=1), 9)) for case, control, gap in best_pairs(cases, controls, 4)]


def built(spark, admissions, cultures):
    return SabCohort(ClinicalTables(spark, frames={
        "admissions": spark.createDataFrame(admissions, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, "
                                            "admission_type string, hospital_expire_flag int"),
        "microbiologyevents": spark.createDataFrame(cultures, "subject_id long, hadm_id long, chartdate timestamp_ntz, charttime timestamp_ntz, "
                                                    "spec_type_desc string, org_name string")} | {
        name: spark.createDataFrame([], declared_struct(name))
        for name in ("procedureevents", "d_items", "procedures_icd", "d_icd_procedures", "labevents", "d_labitems")}))


def test_matched_controls_compete(spark):
    """Made-up stays: many infected ones compete for few controls, with equal gaps and unequal lengths."""
    random.seed(5)
    start, hour = dt.datetime(2150, 1, 1), dt.timedelta(hours=1)
    admissions, cultures = [], []
    for hadm in range(260):
        at = start + hour * random.randrange(24 * 90)
        infected = hadm % 3 == 0
        onset = hour * random.randrange(50, 400)
        admissions.append((random.randrange(200), hadm, at, at + (onset + hour if infected else hour * random.randrange(10, 500)), random.choice("AB"), 0))
        if infected:
            cultures.append((admissions[-1][0], hadm, at, at + onset, "BLOOD CULTURE", "STAPH AUREUS COAG +"))
    stay = {a[1]: a for a in admissions}
    cases = [(c[0], c[1], stay[c[1]][4], stay[c[1]][2], c[3] - stay[c[1]][2]) for c in cultures]
    controls = [(a[0], a[1], a[4], a[2], a[3] - a[2]) for a in admissions if a[1] % 3]
    found = outcomes.matched_controls(built(spark, admissions, cultures), per_case=2).collect()
    assert sorted((r.hadm_id, r.control_hadm_id) for r in found) == [p[:2] for p in best_pairs(cases, controls, 2)]


def test_rate_of_split_stays_and_spaced_isolates(spark):
    """Made-up stays across month ends, within one date and ending before they start; cultures on days 0, 10, 20 and 30."""
    def t(month, day, hour=0):
        return dt.datetime(2150, month, day, hour)

    admissions = [(1, 1, t(1, 30, 9), t(3, 2, 8), "A", 0), (2, 2, t(5, 5, 1), t(5, 5, 2), "A", 0), (3, 3, t(5, 5, 3), t(5, 4), "A", 0)]
    cultures = [(1, 1, t(2, d), t(2, d, 5), "BLOOD CULTURE", "STAPH AUREUS COAG +") for d in (5, 5, 9)]
    cultures += [(7, None, t(1, 1) + dt.timedelta(days=d), None, "BLOOD", "staph aureus") for d in (0, 10, 20, 30)]
    c = built(spark, admissions, cultures)
    assert sorted(map(tuple, infection_rate_monthly(c).collect())) == [
        (dt.date(2150, 1, 1), 2, 0, 0.0), (dt.date(2150, 2, 1), 28, 1, 10_000 / 28), (dt.date(2150, 3, 1), 1, 0, 0.0), (dt.date(2150, 5, 1), 1, 0, 0.0)]
    assert sorted(map(tuple, first_isolates(c).collect())) == [
        (1, dt.date(2150, 2, 5), 1, 1), (7, dt.date(2150, 1, 1), 1, 1), (7, dt.date(2150, 1, 21), 2, 1)]
