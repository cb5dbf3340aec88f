"""Every cohort stage against its reference SQL, on a scale-0.01 table set and on a
small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortkit import jobs
from cohortkit.plans import cohort_sql
from tests.compare import assert_same
from tests.conftest import duckdb_over

STAGES = [
    "positive_cultures", "late_onset_index", "early_onset_index", "device_concepts",
    "device_intervals", "criterion_device", "surgical_procedures", "criterion_surgery",
    "criterion_invasive", "neutrophil_concepts", "low_neutrophil_results", "neutrophil_window",
    "criterion_neutropenia", "early_with_criteria", "hospital_acquired", "community_acquired",
    "acquisition_labels", "systolic_concepts", "systolic_readings", "time_to_recovery",
    "sustained_hypotension", "hypotension_at_index", "diagnosis_code_match",
    "earliest_evidence", "index_event_evidence", "hospital_cohort_enriched",
    "literal_padding", "infection_cohort",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, root):
    folder = f"{root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no table set at {folder}")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", STAGES)
def test_stage_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, getattr(cohort_sql, name.upper()))
