"""Opt-in variants of the phenotype that follow its stated definition where the default
rule departs from it. None of them changes the default cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.timeops import calendar_date, minute_boundaries
from cohortkit.operators.concepts import keyword_concepts, restrict_to
from cohortkit.operators.temporal import calendar_window_join, next_later_time
from cohortkit.plans.infection import ADMISSION, COMMUNITY, HOSPITAL, K, SabCohort

# Factors that bring a neutrophil count to thousands per microlitre, by exact unit text.
NEUTROPHIL_UNIT_FACTORS = {"K/uL": 1.0, "x10E9/L": 1.0, "#/uL": 0.001}

POST_DISCHARGE_MAX_MIN = 2880
SURGERY_MAX_DAYS = 30


def first_positive_culture(c: SabCohort) -> DataFrame:
    """The single first positive culture per admission, labelled early or late."""
    first = c.timed_cultures.groupBy(*ADMISSION, "admittime").agg(F.min("sab_time").alias("sab_time"))
    late = minute_boundaries("admittime", "sab_time") > F.lit(c.params.onset_cutoff_min)
    return first.select(*ADMISSION, "sab_time",
                        F.when(late, F.lit("late")).otherwise(F.lit("early")).alias("onset"))


def merged_hypotension_episodes(c: SabCohort, admissions: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive low reading times merged into one spell ending at the first
    normal time. A time is low when any reading there is low.

    Consecutive low times share their next normal time, so a spell is the group of low
    times with the same recovery time: the as-of operator plus one aggregation. Given
    `admissions` (subject_id, hadm_id), only their readings are read.
    """
    readings = c.systolic_readings
    if admissions is not None:
        readings = readings.join(admissions.select(*ADMISSION).distinct(), ADMISSION, "left_semi")
    points = (readings.groupBy(*ADMISSION, "charttime")
              .agg(F.bool_or("is_low").alias("low")))
    low = F.col("low")
    nxt = next_later_time(points, ADMISSION, "charttime", low, ~low, "recovery_time",
                          bucket_hours=c.params.time_bucket_hours)
    spells = nxt.groupBy(*ADMISSION, "recovery_time").agg(
        F.min("charttime").alias("spell_start"), F.count(F.lit(1)).alias("low_times"))
    return spells.select(*ADMISSION, "spell_start", "recovery_time",
                         minute_boundaries("spell_start", "recovery_time").alias("duration_min"),
                         "low_times")


def community_hypotension(c: SabCohort) -> DataFrame:
    """Community-acquired index events that also lie inside sustained low pressure."""
    return c.in_hypotension(c.community_acquired)


def post_discharge_onset(c: SabCohort, max_min: int = POST_DISCHARGE_MAX_MIN) -> DataFrame:
    """First positive culture taken within 48 hours after discharge, per admission."""
    cultures = c.positive_cultures(()).filter(
        F.col("hadm_id").isNotNull() & F.col("sab_time").isNotNull())
    adm = c.tables.table("admissions", ["hadm_id", "dischtime"])
    after = minute_boundaries("dischtime", "sab_time")
    return (cultures.join(adm, "hadm_id", "inner")
            .filter((after > 0) & (after <= F.lit(max_min)))
            .groupBy(*ADMISSION, "dischtime").agg(F.min("sab_time").alias("sab_time"))
            .select(*ADMISSION, "sab_time", "dischtime"))


def neutropenia_unit_checked(c: SabCohort) -> DataFrame:
    """The neutropenia criterion with counts brought to thousands per microlitre first;
    rows with other or missing units are skipped."""
    labs = c.neutrophil_results((), more=("valueuom",))
    factor = F.lit(None).cast("double")
    for unit, f in NEUTROPHIL_UNIT_FACTORS.items():
        factor = F.when(F.col("valueuom") == F.lit(unit), F.lit(f)).otherwise(factor)
    scaled = F.col("valuenum") * factor
    low_days = (labs.filter(scaled < F.lit(c.params.low_neutrophil_below))
                .select("subject_id", calendar_date("charttime").alias("test_date")))
    return c.neutropenia_from(c.neutrophil_window_from(low_days))


def sustained_episodes(c: SabCohort) -> DataFrame:
    """Merged spells lasting at least the minimum duration, in the spell shape the
    hypotension step reads (low_time is the spell's first low reading time)."""
    return (merged_hypotension_episodes(c)
            .filter(F.col("duration_min") >= F.lit(c.params.min_hypotension_min))
            .select(*ADMISSION, F.col("spell_start").alias("low_time"), "recovery_time",
                    "duration_min"))


def hypotension_episode_cohort(c: SabCohort) -> DataFrame:
    """Opt-in: the flagship cohort with merged low-pressure spells in place of one spell
    per low reading time. Spells of an admission do not overlap, so an HA event gives at
    most one row; community-acquired rows are appended as in the flagship."""
    at_index = c.in_hypotension(c.hospital_acquired, spells=sustained_episodes(c))
    return c.enriched_from(at_index).unionByName(c.community_rows)


def surgery_within_30_days(c: SabCohort, max_days: int = SURGERY_MAX_DAYS) -> DataFrame:
    """Early index events at most max_days after a surgical procedure of the same patient:
    K, surgery_date (the latest such date) and days_since_surgery.

    The procedure's recorded date counts, in whatever stay it took place; one on the day of
    the culture counts, later ones never do.
    """
    titles = c.tables.table("d_icd_procedures", ["icd_code", "long_title"])
    surgical = keyword_concepts(titles, "icd_code", "long_title", any_of=c.params.surgery_title_words)
    coded = c.tables.table("procedures_icd", ["subject_id", "icd_code", "chartdate"])
    dates = (restrict_to(coded, surgical, "icd_code", c.dictionary_bytes("d_icd_procedures"))
             .select("subject_id", calendar_date("chartdate").alias("surgery_date")).distinct())
    near = calendar_window_join(c.early_onset_index.select(*K), dates, ["subject_id"],
                                "sab_time", "surgery_date", max_days, 0)
    return (near.groupBy(*K).agg(F.max("surgery_date").alias("surgery_date"))
            .withColumn("days_since_surgery",
                        F.date_diff(calendar_date("sab_time"), "surgery_date").cast("long")))


def stated_definition_cohort(c: SabCohort) -> DataFrame:
    """One cohort by the clinical definition as stated, with every correction applied.

    An admission's first positive culture enters it when taken during the stay or within 48
    hours after discharge, inside a spell of low pressure with at least an hour to go. It
    is hospital-acquired when late, after discharge, or when any criterion holds; surgery
    counts by its recorded date and neutrophil counts by their unit.
    """
    stays = c.tables.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]).distinct()
    since_discharge = minute_boundaries("dischtime", "sab_time")
    first = (first_positive_culture(c).join(stays, ADMISSION, "inner")
             .filter((F.col("admittime") <= F.col("sab_time")) & (since_discharge <= F.lit(POST_DISCHARGE_MAX_MIN)))
             .select(*K, "onset", (since_discharge >= 1).alias("_discharged")))
    spells = merged_hypotension_episodes(c, first).select(
        *ADMISSION, F.col("spell_start").alias("hypotension_starts"),
        F.col("recovery_time").alias("hypotension_recover"))
    left = minute_boundaries("sab_time", "hypotension_recover")
    low = first.join(spells, ADMISSION, "inner").filter(
        (F.col("hypotension_starts") <= F.col("sab_time")) & (left >= F.lit(c.params.min_remaining_min)))

    criteria = {"has_device": c.criterion_device, "has_surgery": surgery_within_30_days(c),
                "has_invasive": c.criterion_invasive, "has_neutropenia": neutropenia_unit_checked(c)}
    met = None
    for name, events in criteria.items():
        part = events.select(*K, F.lit(name).alias("_criterion"))
        met = part if met is None else met.unionByName(part)
    met = met.groupBy(*K).agg(*[F.bool_or(F.col("_criterion") == name).alias(name) for name in criteria])
    coded = c.diagnosis_code_match.withColumn("has_relevant_icd", F.lit(True))
    rows = (low.join(met, K, "left").join(coded, ADMISSION, "left")
            .fillna(False, [*criteria, "has_relevant_icd"]))
    hospital = (F.col("onset") == "late") | F.col("_discharged")
    for name in criteria:
        hospital = hospital | F.col(name)
    return rows.select(*K, F.when(hospital, HOSPITAL).otherwise(COMMUNITY).alias("sab_type"),
                       "hypotension_starts", "hypotension_recover", *criteria, "has_relevant_icd")
