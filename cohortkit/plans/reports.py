"""Reports over the cohort: parameter sweeps, code agreement, stage counts, quantiles,
and the checked load that writes curated copies of the inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.infection import ADMISSION, COMMUNITY, HOSPITAL, K, SabCohort
from cohortkit.session import new_run_dir
from cohortkit.sources.schemas import CLINICAL_TABLES
from cohortkit.sources.tables import write_curated

ONSET_CUTOFFS_MIN = (1440, 2880, 4320)
SYSTOLIC_THRESHOLDS = (90, 100)
MIN_DURATIONS_MIN = (30, 60, 120)
DURATION_QUANTILES = (0.5, 0.9, 0.99)
# Sketch accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _stack(df: DataFrame, rows: list[tuple[str, ...]], names: list[str]) -> DataFrame:
    """Unpivot a one-row frame: each tuple lists literal SQL values then a column name."""
    body = ", ".join(", ".join(r) for r in rows)
    return df.selectExpr(f"stack({len(rows)}, {body}) AS ({', '.join(names)})")


def onset_cutoff_sweep(c: SabCohort, cutoffs=ONSET_CUTOFFS_MIN) -> DataFrame:
    """Early and late index-event counts per onset cutoff, in one pass over the cultures.

    An admission has a late index event under cutoff x exactly when its latest culture
    onset exceeds x, and an early one when its earliest onset is at most x.
    """
    per_adm = c.timed_cultures.groupBy(*ADMISSION).agg(
        F.min("onset_min").alias("first_onset"), F.max("onset_min").alias("last_onset"))
    sums = []
    for x in cutoffs:
        sums.append(F.count(F.when(F.col("first_onset") <= x, 1)).alias(f"early_{x}"))
        sums.append(F.count(F.when(F.col("last_onset") > x, 1)).alias(f"late_{x}"))
    totals = per_adm.agg(*sums)
    rows = []
    for x in cutoffs:
        rows.append((f"CAST({x} AS BIGINT)", "'early'", f"early_{x}"))
        rows.append((f"CAST({x} AS BIGINT)", "'late'", f"late_{x}"))
    return _stack(totals, rows, ["cutoff_min", "onset", "n"])


def hypotension_threshold_sweep(c: SabCohort, thresholds=SYSTOLIC_THRESHOLDS,
                                durations=MIN_DURATIONS_MIN) -> DataFrame:
    """Sustained low-pressure row counts per (threshold, minimum duration).

    The thresholds become part of the key of one as-of computation, so every threshold
    shares a single scan and shuffle of the readings.
    """
    readings = c.systolic_readings.select("subject_id", "hadm_id", "charttime", "sbp_value")
    thr = F.explode(F.array(*[F.lit(int(t)).cast("long") for t in thresholds])).alias("threshold")
    swept = readings.select(thr, "*").withColumn("is_low", F.col("sbp_value") < F.col("threshold"))
    from cohortkit.operators.temporal import time_to_recovery

    rec = time_to_recovery(swept, ["threshold", *ADMISSION], "charttime", "is_low",
                           bucket_hours=c.params.time_bucket_hours)
    counts = rec.agg(*[
        F.count(F.when((F.col("threshold") == t) & (F.col("duration_min") >= d), 1))
        .alias(f"n_{t}_{d}") for t in thresholds for d in durations])
    rows = [(f"CAST({t} AS BIGINT)", f"CAST({d} AS BIGINT)", f"n_{t}_{d}")
            for t in thresholds for d in durations]
    return _stack(counts, rows, ["threshold", "min_duration", "n"])


def icd_code_agreement(c: SabCohort) -> DataFrame:
    """Share of labelled index events whose admission carries a listed diagnosis code."""
    coded = c.diagnosis_code_match.withColumn("_coded", F.lit(True))
    labelled = c.acquisition_labels.join(coded, ADMISSION, "left")
    is_coded = F.coalesce(F.col("_coded"), F.lit(False))
    ha = F.col("sab_type") == HOSPITAL
    ca = F.col("sab_type") == COMMUNITY
    totals = labelled.agg(
        F.count(F.when(ha, 1)).alias("i_ha"), F.count(F.when(ha & is_coded, 1)).alias("c_ha"),
        F.count(F.when(ca, 1)).alias("i_ca"), F.count(F.when(ca & is_coded, 1)).alias("c_ca"),
        F.count(F.lit(1)).alias("i_all"), F.count(F.when(is_coded, 1)).alias("c_all"))
    rows = [(f"'{HOSPITAL}'", "i_ha", "c_ha"), (f"'{COMMUNITY}'", "i_ca", "c_ca"),
            ("'All'", "i_all", "c_all")]
    out = _stack(totals, rows, ["sab_type", "index_events", "coded_events"])
    return out.withColumn(
        "share",
        F.when(F.col("index_events") > 0,
               F.col("coded_events").cast("double") / F.col("index_events").cast("double")))


# Sepsis and S. aureus codes of ICD-10, each also the stem of a family of longer codes.
CODE_FAMILIES = ("A410", "B956", "P362", "R788")


def code_family_agreement(c: SabCohort, codes: tuple[str, ...] = CODE_FAMILIES) -> DataFrame:
    """Share of infected admissions that codes find (sensitivity) and share of coded ones
    that are infected (ppv), for each code and any of them, exact and as a family.

    A family holds all codes that begin with the stem once dots, blanks and case are
    ignored: `A41.02` and ` a410 ` belong to A410. One row per admission on either side."""
    dx = c.tables.table("diagnoses_icd", [*ADMISSION, "icd_code", "icd_version"]).filter("icd_version = 10")
    plain = F.upper(F.regexp_replace("icd_code", "[. ]", ""))
    tests = {(code, match): test for code in codes for match, test in (
        ("exact", F.col("icd_code") == code), ("family", plain.startswith(code)))}
    for match in ("exact", "family"):
        tests["any", match] = F.greatest(*(tests[code, match] for code in codes))
    flags = {key: f"_{i}" for i, key in enumerate(tests)}
    coded = dx.groupBy(*ADMISSION).agg(*(F.max(test).alias(flags[key]) for key, test in tests.items()))
    infected = c.index_events.select(*ADMISSION).distinct().withColumn("_infected", F.lit(True))
    totals = infected.join(coded, ADMISSION, "full_outer").agg(F.count("_infected").alias("infected"), *(
        F.count(F.when(F.col(flag) & extra, 1)).alias(name + flag)
        for flag in flags.values() for name, extra in (("coded", F.lit(True)), ("both", F.col("_infected")))))
    rows = [(f"'{code}'", f"'{match}'", "infected", "coded" + flag, "both" + flag) for (code, match), flag in flags.items()]
    counts = _stack(totals, rows, ["code", "match", "infected", "coded", "both"])
    return counts.withColumns({name: F.when(F.col(of) > 0, F.col("both") / F.col(of))
                               for name, of in (("sensitivity", "infected"), ("ppv", "coded"))})


def icd_phenotype_crosstab(c: SabCohort) -> DataFrame:
    """Admissions found by the culture phenotype (any index event) against admissions
    carrying a listed diagnosis code: both, phenotype only, code only, the share of
    phenotype admissions the codes find, and the share of coded admissions the cultures
    confirm. One full outer join of two one-row-per-admission sets."""
    found = c.index_events.select(*ADMISSION).distinct().withColumn("_found", F.lit(True))
    coded = c.diagnosis_code_match.withColumn("_coded", F.lit(True))
    pairs = found.join(coded, ADMISSION, "full_outer")
    is_found = F.coalesce(F.col("_found"), F.lit(False))
    is_coded = F.coalesce(F.col("_coded"), F.lit(False))
    counts = pairs.agg(
        F.count(F.when(is_found & is_coded, 1)).alias("phenotype_and_code"),
        F.count(F.when(is_found & ~is_coded, 1)).alias("phenotype_only"),
        F.count(F.when(~is_found & is_coded, 1)).alias("code_only"))

    def share(part: str, other: str):
        total = F.col(part) + F.col(other)
        return F.when(total > 0, F.col(part).cast("double") / total.cast("double"))

    return counts.select("phenotype_and_code", "phenotype_only", "code_only",
                         share("phenotype_and_code", "phenotype_only").alias("code_sensitivity"),
                         share("phenotype_and_code", "code_only").alias("culture_confirmed_share"))


def cohort_branch_counts(c: SabCohort) -> DataFrame:
    """Row counts at each stage of one run of the cohort, as a cross-check.

    Stages are counted where they are one row per key: index events by onset, the
    criteria from the one-row-per-event evidence table, and the cohort rows by label, so
    the report needs a few small aggregations rather than one pipeline per quantity.
    Community-acquired events are counted as the cohort's community rows.
    """
    one = F.lit(1)
    per_adm = c.index_events.groupBy("hadm_id").agg(
        F.count(F.when(F.col("is_late"), one)).alias("late"),
        F.count(F.when(~F.col("is_late"), one)).alias("early"))
    index = per_adm.agg(
        F.sum("late").alias("late_index"), F.sum("early").alias("early_index"),
        F.count(F.when((F.col("late") > 0) & (F.col("early") > 0), one)).alias("both_kinds"))
    evidence = c.evidence.agg(
        F.count(F.when(F.col("has_device"), one)).alias("device"),
        F.count("surgery_min").alias("surgery"),
        F.count("invasive_min").alias("invasive"),
        F.count("low_anc_days").alias("neutropenia"),
        F.count(one).alias("early_with_criteria"))
    ha = F.col("sab_type") == HOSPITAL
    cohort = c.infection_cohort.agg(
        F.count(F.when(~ha, one)).alias("community_acquired"),
        F.count_distinct(F.when(ha, F.struct(*K))).alias("index_in_hypotension"),
        F.count(F.when(ha, one)).alias("hospital_rows"),
        F.count(F.when(F.col("has_relevant_icd"), one)).alias("rows_with_icd"),
        F.count(one).alias("final_rows"))
    admissions = c.tables.table("admissions", ["hadm_id"]).agg(F.count(one).alias("admissions"))
    cultures = c.positive_cultures(()).agg(F.count(one).alias("positive_cultures"))
    hospital = c.hospital_acquired.agg(F.count(one).alias("hospital_acquired"))
    parts = [
        (admissions, ["admissions"]),
        (cultures, ["positive_cultures"]),
        (index, ["late_index", "early_index", "both_kinds"]),
        (evidence, ["device", "surgery", "invasive", "neutropenia", "early_with_criteria"]),
        (hospital, ["hospital_acquired"]),
        (cohort, ["community_acquired", "index_in_hypotension", "hospital_rows",
                  "rows_with_icd", "final_rows"]),
    ]
    stacked = [_stack(df, [(f"'{q}'", f"CAST(coalesce({q}, 0) AS BIGINT)") for q in names],
                      ["quantity", "n"]) for df, names in parts]
    return reduce(DataFrame.unionByName, stacked)


def duration_quantiles_approx(c: SabCohort, quantiles=DURATION_QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of sustained low-pressure durations (one sketch per task,
    merged; no sort of the whole column)."""
    qs = [float(q) for q in quantiles]
    approx = c.sustained_hypotension.agg(
        F.percentile_approx("duration_min", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                         F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("long") for _ in qs]))
                         .alias("duration_min"))
    return (approx.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.duration_min").cast("long").alias("duration_min")))


def clinical_tables_load(c: SabCohort, out_dir: str | None = None) -> DataFrame:
    """Check the ten tables against their declared schema, write curated copies with the
    declared columns to a new folder, and count the rows written per table.

    The folder defaults to a fresh one under the session's shared checkpoint folder.
    """
    spark = c.tables.spark
    out_dir = out_dir or new_run_dir(spark, "curated")
    paths = write_curated(c.tables, out_dir)
    parts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in CLINICAL_TABLES]
    return reduce(DataFrame.unionByName, parts)
