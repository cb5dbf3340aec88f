"""Plan shape: no cartesian products or nested-loop joins, no Python UDFs, filters and
column pruning reaching the scans."""

from __future__ import annotations

import re

import pytest

from cohortkit import jobs

FLAGSHIP = ["infection_cohort", "time_to_recovery", "interval_join", "proximity_join",
            "calendar_window_join", "asof_forward_join", "hypotension_threshold_sweep",
            "merged_hypotension_episodes", "first_value", "cohort_branch_counts",
            "culture_recurrence", "device_exposure", "hypotension_episode_cohort"]

DICTIONARIES = ("d_items", "d_labitems", "d_icd_procedures")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FLAGSHIP)
def test_no_cartesian_or_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"
    # A window without partition keys would sort every row in one task.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name}: unpartitioned window {line}"
    assert "Window" in plan or name not in ("time_to_recovery", "asof_forward_join")


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


@pytest.mark.parametrize("name", ["infection_cohort", "device_exposure", "culture_recurrence",
                                  "cohort_branch_counts"])
def test_planned_broadcasts_read_only_dictionaries(spark, root, name):
    """Before any stage has run, a side is broadcast only when a fixed-size dictionary
    bounds it (it is drawn from one or semi-joined to one); anything else waits for
    its measured size."""
    lines = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001")).splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" not in line:
            continue
        depth = _depth(line)
        scans = []
        for below in lines[i + 1:]:
            if _depth(below) <= depth:
                break
            if "FileScan" in below or "InMemoryRelation" in below or "Scan " in below:
                scans.append(below)
        assert scans, line
        assert any(f"/{d}.parquet" in scan for scan in scans for d in DICTIONARIES), \
            f"{name} broadcasts a side no dictionary bounds: {scans[0].strip()[:200]}"


def test_chart_scan_is_pruned_and_filtered(spark, root):
    plan = _plan(jobs.time_to_recovery(spark, f"{root}/sf0.001"))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*chartevents", plan)
    assert scans, plan
    for cols in scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names == {"subject_id", "hadm_id", "itemid", "charttime", "valuenum"}
    assert "PushedFilters: [IsNotNull(valuenum)" in plan


def test_missing_declared_column_fails(spark, tmp_path):
    from cohortkit.sources.schemas import SchemaMismatch
    from cohortkit.sources.tables import load_table

    path = tmp_path / "admissions.parquet"
    spark.createDataFrame([(1, 2)], "subject_id long, hadm_id long").write.parquet(str(path))
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "admissions")


def test_mistyped_declared_column_fails(spark, tmp_path):
    from cohortkit.sources.schemas import SchemaMismatch
    from cohortkit.sources.tables import load_table

    path = tmp_path / "d_items.parquet"
    spark.createDataFrame([("7", "x")], "itemid string, label string").write.parquet(str(path))
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "d_items")


@pytest.mark.parametrize("name", ["time_to_recovery", "asof_forward_join"])
def test_asof_input_is_shuffled_once(spark, root, name):
    """Both branches of the as-of step read one shuffle of its input, so the readings
    are scanned once; the adaptive plan reuses that exchange."""
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "isFinalPlan=true" in final
    assert any("ReusedExchange" in line and "REPARTITION_BY_COL" in line
               for line in final.splitlines()), final


def test_cohort_scans_charts_once(spark, root):
    """Recovery reads the kept readings of infected admissions in both of its branches, and
    no filter is built from all charts."""
    from cohortkit.plans.infection import SabCohort
    from cohortkit.sources.tables import ClinicalTables

    cohort = SabCohort(ClinicalTables(spark, f"{root}/sf0.001"))
    cohort.fill()
    plan = cohort.hypotension_at_index._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation" in plan and "might_contain" not in plan
    assert not [line for line in plan.splitlines() if " Relation [" in line and "valuenum" in line], plan
    cohort.release()
    assert not cohort.index_events.is_cached and not cohort.evidence.is_cached
