"""Single-operator queries, reports and opt-in variants against their reference SQL."""

from __future__ import annotations

import os

import pytest

from cohortkit import jobs
from cohortkit.plans import table_queries_sql
from tests.compare import assert_same
from tests.conftest import duckdb_over

QUERIES = [
    "table_scan",
    "inner_join",
    "composite_key_join",
    "multiway_join",
    "dictionary_join",
    "semi_join",
    "anti_join",
    "left_enrich",
    "interval_join",
    "offset_window_join",
    "proximity_join",
    "project_alias",
    "case_fold",
    "like_contains",
    "to_date",
    "date_add_sub",
    "absolute_hour_gap",
    "keywords_all",
    "keywords_any",
    "threshold_filter",
    "null_test",
    "between_filter",
    "case_when",
    "if_flag",
    "calendar_window_join",
    "asof_forward_join",
    "distinct_rows",
    "group_min",
    "count_distinct",
    "having_filter",
    "aggregate_expression",
    "first_value",
    "union_all",
    "union_distinct",
    "datetime_diff",
    "datetime_add",
    "onset_cutoff_sweep",
    "hypotension_threshold_sweep",
    "icd_code_agreement",
    "icd_phenotype_crosstab",
    "cohort_branch_counts",
    "first_positive_culture",
    "merged_hypotension_episodes",
    "hypotension_episode_cohort",
    "community_hypotension",
    "post_discharge_onset",
    "neutropenia_unit_checked",
    "inline_code_table",
    "subquery_reuse",
    "multiply",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, root):
    folder = f"{root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no table set at {folder}")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, getattr(table_queries_sql, name.upper()))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_quantiles_within_rank_tolerance(spark, root, scale):
    """Each reported duration is a real duration whose rank lies within 1% of n of the
    exact rank ceil(q * n)."""
    import math

    folder = f"{root}/{scale}"
    durations = sorted(r.duration_min for r in jobs.sustained_hypotension(spark, folder).collect())
    n = len(durations)
    for row in jobs.duration_quantiles_approx(spark, folder).collect():
        if n == 0:
            assert row.duration_min is None
            continue
        exact = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, d in enumerate(durations) if d == row.duration_min]
        assert ranks, row
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n
