"""Single-operator queries over the clinical tables.

Each function shows one relational building block of the cohort (a join kind, a filter,
an aggregate, a scalar function) on real tables, so it can be run, timed and checked on
its own. They take a SabCohort because several start from its positive cultures or
concept sets.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import contains_all, fold_case
from cohortkit.functions.timeops import (
    add_days,
    calendar_date,
    hour_boundaries,
    minute_boundaries,
)
from cohortkit.operators.concepts import (
    bounded_broadcast,
    code_list_predicate,
    inline_code_table,
    keyword_filter,
)
from cohortkit.operators.temporal import (
    calendar_window_join,
    hour_band_join,
    interval_join,
    next_later_time,
)
from cohortkit.plans.infection import ADMISSION, SabCohort

# Keyword sets of the stand-alone keyword queries.
TEST_NAME_WORDS = ("blood", "culture")
RESECTION_TITLE_WORDS = ("bypass", "excision", "resection")

# Closed admission-time range of the range filter: the calendar year 2152.
YEAR_2152 = ("2152-01-01 00:00:00", "2152-12-31 23:59:59.999999")

LONG_STAY_DAYS = 7
LOW_COUNT_BELOW = 0.5
MIN_SPECIMENS = 3


def table_scan(c: SabCohort) -> DataFrame:
    """Bedside readings by declared columns and types; other columns are dropped."""
    return c.tables.table("chartevents")


def inner_join(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", ["microevent_id", "hadm_id"])
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    return micro.join(adm, "hadm_id", "inner").select("microevent_id", "hadm_id", "admittime")


def composite_key_join(c: SabCohort) -> DataFrame:
    labs = c.tables.table("labevents", ["labevent_id", "subject_id", "hadm_id"])
    adm = c.tables.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"])
    return labs.join(adm, ADMISSION, "inner").select("labevent_id", "admittime", "dischtime")


def multiway_join(c: SabCohort) -> DataFrame:
    codes = c.tables.table("procedures_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"])
    titles = c.tables.table("d_icd_procedures", ["icd_code", "long_title"])
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    return (codes.join(bounded_broadcast(titles, c.dictionary_bytes("d_icd_procedures")),
                       "icd_code", "inner")
            .join(adm, "hadm_id", "inner")
            .select("subject_id", "hadm_id", "icd_code", "icd_version", "long_title", "admittime"))


def dictionary_join(c: SabCohort) -> DataFrame:
    labs = c.tables.table("labevents", ["labevent_id", "itemid"])
    items = c.tables.table("d_labitems", ["itemid", "label", "fluid"])
    return (labs.join(bounded_broadcast(items, c.dictionary_bytes("d_labitems")), "itemid", "inner")
            .select("labevent_id", "itemid", "label", "fluid"))


def semi_join(c: SabCohort) -> DataFrame:
    """Admissions with a positive culture; culture ids are made distinct before the shuffle."""
    adm = c.tables.table("admissions", ["hadm_id", "subject_id"])
    linked = c.positive_cultures(()).select("hadm_id").distinct()
    return adm.join(linked, "hadm_id", "left_semi").select("hadm_id", "subject_id")


def anti_join(c: SabCohort) -> DataFrame:
    """Admissions without any bedside reading; readings shrink to distinct ids map-side."""
    adm = c.tables.table("admissions", ["hadm_id", "subject_id"])
    seen = c.tables.table("chartevents", ["hadm_id"]).distinct()
    return adm.join(seen, "hadm_id", "left_anti").select("hadm_id", "subject_id")


def left_enrich(c: SabCohort) -> DataFrame:
    adm = c.tables.table("admissions", ["hadm_id", "subject_id"])
    per_adm = (c.positive_cultures(()).filter(F.col("hadm_id").isNotNull())
               .groupBy("hadm_id")
               .agg(F.min("sab_time").alias("first_positive_time"),
                    F.count(F.lit(1)).alias("positive_rows")))
    coded = c.diagnosis_code_match.withColumn("_coded", F.lit(True))
    return (adm.join(per_adm, "hadm_id", "left").join(coded, ADMISSION, "left")
            .select("hadm_id", "first_positive_time",
                    F.coalesce(F.col("positive_rows"), F.lit(0)).cast("long").alias("positive_rows"),
                    F.coalesce(F.col("_coded"), F.lit(False)).alias("has_relevant_icd")))


def lab_procedure_overlap(c: SabCohort) -> DataFrame:
    """Laboratory draws inside procedure intervals of the same admission."""
    labs = c.tables.table("labevents", ["labevent_id", "hadm_id", "charttime"])
    procs = c.tables.table("procedureevents", ["orderid", "hadm_id", "starttime", "endtime"])
    pairs = interval_join(labs.filter(F.col("hadm_id").isNotNull()), procs, ["hadm_id"],
                          "charttime", "starttime", "endtime",
                          bucket_hours=c.params.time_bucket_hours)
    return pairs.select("labevent_id", "orderid")


def offset_window_join(c: SabCohort) -> DataFrame:
    cultures = c.positive_cultures().filter(F.col("hadm_id").isNotNull())
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    return (cultures.join(adm, "hadm_id", "inner")
            .filter(F.col("sab_time").between(add_days("admittime", 1), add_days("admittime", 30)))
            .select("microevent_id", "hadm_id", "sab_time", "admittime"))


def proximity_join(c: SabCohort) -> DataFrame:
    cultures = c.positive_cultures().filter(F.col("hadm_id").isNotNull()).select(
        "microevent_id", "hadm_id", "sab_time")
    procs = c.tables.table("procedureevents", ["orderid", "hadm_id", "starttime"])
    pairs = hour_band_join(cultures, procs, ["hadm_id"], "sab_time", "starttime",
                           c.params.invasive_window_hours, hours_col="hours")
    return pairs.select("microevent_id", "orderid", "hours")


def project_alias(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", [
        "microevent_id", "subject_id", "hadm_id", "charttime", "chartdate", "spec_type_desc",
        "org_name"])
    return micro.select("microevent_id", "subject_id", "hadm_id",
                        F.col("charttime").alias("sab_time"),
                        F.col("chartdate").alias("culture_date"),
                        F.col("spec_type_desc").alias("specimen"),
                        F.col("org_name").alias("organism"))


def case_fold(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", ["microevent_id", "spec_type_desc", "org_name"])
    return micro.select("microevent_id", fold_case("spec_type_desc").alias("specimen_lower"),
                        fold_case("org_name").alias("organism_lower"))


def like_contains(c: SabCohort) -> DataFrame:
    titles = c.tables.table("d_icd_procedures")
    folded = fold_case("long_title")

    def flag(word: str):
        return F.coalesce(folded.like(f"%{word}%"), F.lit(False))

    return titles.select("icd_code", "icd_version", flag("surgery").alias("has_surgery"),
                         flag("procedure").alias("has_procedure"),
                         flag("operation").alias("has_operation"))


def to_date(c: SabCohort) -> DataFrame:
    labs = c.tables.table("labevents", ["labevent_id", "charttime"])
    return labs.select("labevent_id", calendar_date("charttime").alias("test_date"))


def date_add_sub(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", ["microevent_id", "charttime"])
    day = calendar_date("charttime")
    return micro.select("microevent_id", F.date_sub(day, 3).alias("window_start"),
                        F.date_add(day, 3).alias("window_end"))


def absolute_hour_gap(c: SabCohort) -> DataFrame:
    procs = c.tables.table("procedureevents", ["orderid", "starttime", "endtime"])
    hours = hour_boundaries("starttime", "endtime")
    return procs.select("orderid", hours.alias("hours"), F.abs(hours).alias("abs_hours"))


def keywords_all(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", ["microevent_id", "test_name"])
    return micro.filter(contains_all("test_name", TEST_NAME_WORDS))


def keywords_any(c: SabCohort) -> DataFrame:
    return keyword_filter(c.tables.table("d_icd_procedures"), "long_title",
                          any_of=RESECTION_TITLE_WORDS)


def threshold_filter(c: SabCohort) -> DataFrame:
    labs = c.tables.table("labevents", ["labevent_id", "itemid", "valuenum"])
    return labs.filter(F.col("valuenum") < F.lit(LOW_COUNT_BELOW))


def null_test(c: SabCohort) -> DataFrame:
    micro = c.tables.table("microbiologyevents", ["microevent_id", "hadm_id", "charttime"])
    return (micro.filter(F.col("hadm_id").isNull() | F.col("charttime").isNull())
            .select("microevent_id", F.col("hadm_id").isNull().alias("missing_hadm"),
                    F.col("charttime").isNull().alias("missing_time")))


def between_filter(c: SabCohort) -> DataFrame:
    lo, hi = YEAR_2152
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    return adm.filter(F.col("admittime").between(F.lit(lo).cast("timestamp_ntz"),
                                                 F.lit(hi).cast("timestamp_ntz")))


def case_when(c: SabCohort) -> DataFrame:
    adm = c.tables.table("admissions", ["hadm_id", "admittime", "dischtime"])
    long_stay = F.col("dischtime") >= add_days("admittime", LONG_STAY_DAYS)
    return adm.select("hadm_id", F.when(long_stay, F.lit("Yes")).otherwise(F.lit("No"))
                      .alias("long_stay"))


def if_flag(c: SabCohort) -> DataFrame:
    adm = c.tables.table("admissions", ["hadm_id", "deathtime"])
    return adm.select("hadm_id", F.when(F.col("deathtime").isNotNull(), F.lit(True))
                      .otherwise(F.lit(False)).alias("died"))


def culture_neutrophil_window(c: SabCohort) -> DataFrame:
    """Positive cultures paired with neutrophil counts of the same patient within three
    calendar days either way, with the signed day offset."""
    cultures = c.positive_cultures().filter(F.col("sab_time").isNotNull()).select(
        "microevent_id", "subject_id", "sab_time")
    labs = c.neutrophil_results().select("labevent_id", "subject_id", "charttime")
    pairs = calendar_window_join(cultures, labs, ["subject_id"], "sab_time", "charttime", 3, 3,
                                 offset_col="day_offset")
    return pairs.select("microevent_id", "labevent_id", "day_offset")


def neutrophil_recovery(c: SabCohort) -> DataFrame:
    """For each low neutrophil count time, the next later count of the patient that is
    not low (any admission)."""
    labs = c.neutrophil_results(()).filter(F.col("valuenum").isNotNull())
    low = F.col("valuenum") < F.lit(c.params.low_neutrophil_below)
    nxt = next_later_time(labs, ["subject_id"], "charttime", low, ~low, "next_time",
                          bucket_hours=c.params.time_bucket_hours)
    return nxt.select("subject_id", F.col("charttime").alias("low_time"), "next_time")


def distinct_rows(c: SabCohort) -> DataFrame:
    cols = ["subject_id", "hadm_id", "stay_id", "charttime", "storetime", "itemid", "valuenum",
            "valueuom"]
    return c.tables.table("chartevents", cols).distinct()


def group_min(c: SabCohort) -> DataFrame:
    charts = c.tables.table("chartevents", ["subject_id", "hadm_id", "itemid", "charttime"])
    return charts.groupBy("subject_id", "hadm_id", "itemid").agg(
        F.min("charttime").alias("first_time"))


def count_distinct(c: SabCohort) -> DataFrame:
    low = c.low_neutrophil_results(())
    return low.groupBy("subject_id").agg(F.count_distinct("test_date").alias("low_days"))


def having_filter(c: SabCohort) -> DataFrame:
    cultures = c.positive_cultures(("micro_specimen_id",)).filter(F.col("hadm_id").isNotNull())
    return (cultures.groupBy("hadm_id")
            .agg(F.count_distinct("micro_specimen_id").alias("specimens"))
            .filter(F.col("specimens") >= F.lit(MIN_SPECIMENS)))


def aggregate_expression(c: SabCohort) -> DataFrame:
    charts = c.tables.table("chartevents", ["subject_id", "hadm_id", "charttime"])
    spans = charts.groupBy(*ADMISSION).agg(F.min("charttime").alias("first_time"),
                                           F.max("charttime").alias("last_time"))
    return spans.withColumn("span_min", minute_boundaries("first_time", "last_time"))


def first_value(c: SabCohort) -> DataFrame:
    """Each positive culture row stamped with the first culture time of its (patient,
    admission) group, NULL ids forming their own group. Ascending order with NULLs first
    makes the first value NULL whenever the group holds a NULL time.

    Computed as a grouped aggregate joined back on the group key (NULL-safe), so a group
    with a great many rows is pre-aggregated map-side rather than sorted in one task.
    """
    rows = c.positive_cultures()
    firsts = (rows.groupBy("subject_id", "hadm_id")
              .agg(F.min("sab_time").alias("_min"),
                   F.bool_or(F.col("sab_time").isNull()).alias("_has_null"))
              .select(F.col("subject_id").alias("_s"), F.col("hadm_id").alias("_h"),
                      F.when(F.col("_has_null"), F.lit(None)).otherwise(F.col("_min"))
                      .alias("first_time")))
    on = rows["subject_id"].eqNullSafe(firsts["_s"]) & rows["hadm_id"].eqNullSafe(firsts["_h"])
    return rows.join(firsts, on, "inner").select(
        "microevent_id", "subject_id", "hadm_id", "sab_time", "first_time")


def union_all(c: SabCohort) -> DataFrame:
    cultures = c.positive_cultures(()).select("subject_id", "hadm_id",
                                              F.col("sab_time").alias("event_time"),
                                              F.lit("culture").alias("kind"))
    low = c.low_neutrophil_results(("hadm_id",)).select(
        "subject_id", "hadm_id", F.col("charttime").alias("event_time"),
        F.lit("low_anc").alias("kind"))
    return cultures.unionByName(low)


def union_distinct(c: SabCohort) -> DataFrame:
    charts = c.tables.table("chartevents", ADMISSION)
    procs = c.tables.table("procedureevents", ADMISSION)
    return charts.unionByName(procs).distinct()


def datetime_diff(c: SabCohort) -> DataFrame:
    adm = c.tables.table("admissions", ["hadm_id", "admittime", "dischtime"])
    return adm.select("hadm_id", minute_boundaries("admittime", "dischtime").alias("diff_minutes"),
                      hour_boundaries("admittime", "dischtime").alias("diff_hours"))


def datetime_add(c: SabCohort) -> DataFrame:
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    return adm.select("hadm_id", add_days("admittime", 1).alias("plus_1_day"),
                      add_days("admittime", 30).alias("plus_30_days"))



def listed_code_usage(c: SabCohort) -> DataFrame:
    """Each listed diagnosis code (an inline code table) with the number of diagnosis rows
    and of admissions coded with it exactly; codes never used show zeros."""
    codes = inline_code_table(c.tables.spark, c.params.diagnosis_codes)
    dx = c.tables.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"])
    used = (dx.filter(code_list_predicate("icd_code", "icd_version", c.params.diagnosis_codes))
            .groupBy("icd_code", "icd_version")
            .agg(F.count(F.lit(1)).alias("diagnosis_rows"),
                 F.count_distinct("subject_id", "hadm_id").alias("admissions")))
    return (codes.join(used, ["icd_code", "icd_version"], "left")
            .select("icd_code", "icd_version",
                    F.coalesce(F.col("diagnosis_rows"), F.lit(0)).cast("long").alias("diagnosis_rows"),
                    F.coalesce(F.col("admissions"), F.lit(0)).cast("long").alias("admissions")))


def index_events(c: SabCohort) -> DataFrame:
    """The shared intermediate every criterion, label and report reads: both onset
    branches' first cultures per admission, with the branch as a label."""
    return c.index_events.select(
        "subject_id", "hadm_id", "sab_time", "admittime",
        F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("early")).alias("onset"))


def culture_onset(c: SabCohort) -> DataFrame:
    """Onset of each placed positive culture in hour and in minute boundaries, and
    whether it is late: more minutes than the cutoff in hours times sixty."""
    cutoff_hours = c.params.onset_cutoff_min // 60
    cultures = c.positive_cultures().filter(F.col("hadm_id").isNotNull())
    adm = c.tables.table("admissions", ["hadm_id", "admittime"])
    timed = cultures.join(adm, "hadm_id", "inner")
    minutes = minute_boundaries("admittime", "sab_time")
    return timed.select("microevent_id", "hadm_id",
                        hour_boundaries("admittime", "sab_time").alias("onset_hours"),
                        minutes.alias("onset_min"),
                        (minutes > F.lit(cutoff_hours) * F.lit(60)).alias("is_late"))
