"""Reports that infection control reads: rates, first isolates, resistance.

* infection rate: hospital-acquired infections per 10,000 patient-days of each month.
* first isolates: infections counted once per patient and episode, repeats set apart.
* antibiogram: share of patients with resistant results, with every subtotal.
* outbreak clusters: infected stays that overlap in time and resist the same antibiotics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import contains_all
from cohortkit.functions.timeops import calendar_date
from cohortkit.operators.graph import components
from cohortkit.operators.temporal import interval_join
from cohortkit.plans.corrections import first_positive_culture
from cohortkit.plans.infection import ADMISSION, K, SabCohort
from cohortkit.session import durable

REPEAT_DAYS = 14
RATE_PER_DAYS = 10_000
ANTIBIOGRAM_KEYS = ("organism", "specimen", "antibiotic", "year")
S_AUREUS = "staphylococcus aureus"


def infection_rate_monthly(c: SabCohort) -> DataFrame:
    """Hospital-acquired infections per 10,000 patient-days, by calendar month.

    Each stay counts its dates from admission up to the day before discharge, or its one date
    if both are the same; stays that end before they start count nothing. An admission's
    infection counts in the month of its first positive culture. Months with neither days
    nor infections give no row; the rate is NULL without patient-days.

    A stay is split at the borders of months, not into days: one row for each month it touches.
    """
    first, end = calendar_date("admittime"), calendar_date("dischtime")
    stays = (c.tables.table("admissions", ["admittime", "dischtime"]).filter(F.col("dischtime") >= F.col("admittime"))
             .select(first.alias("first"), F.greatest(end, F.date_add(first, 1)).alias("end")))
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.date_sub("end", 1), "month"), F.expr("interval 1 month"))
    days = (stays.withColumn("month", F.explode(months))
            .select("month", F.date_diff(F.least("end", F.add_months("month", 1)), F.greatest("first", "month")).cast("long").alias("patient_days"),
                    F.lit(0).cast("long").alias("events")))
    events = (first_positive_culture(c).join(c.hospital_acquired, K, "left_semi")
              .select(F.trunc(calendar_date("sab_time"), "month").alias("month"), F.lit(0).cast("long").alias("patient_days"),
                      F.lit(1).cast("long").alias("events")))
    rows = days.unionByName(events).groupBy("month").agg(F.sum("patient_days").alias("patient_days"), F.sum("events").alias("events"))
    return rows.withColumn("rate", F.when(F.col("patient_days") > 0, F.col("events") * RATE_PER_DAYS / F.col("patient_days")))


def first_isolates(c: SabCohort, repeat_days: int = REPEAT_DAYS) -> DataFrame:
    """Dates on which a patient's positive culture counts as a new infection.

    A patient's first culture date counts, then each one that lies at least `repeat_days` after the
    last that counted; those between are repeats. Returns subject_id, isolate_date, isolate (1, 2...
    per patient) and repeats (dates until the next one that counts). Cultures count in whatever
    stay or none, with or without a time.

    Which date counts depends on the one that counted before, so each patient's dates are
    followed in order. They are made distinct before the shuffle: however many cultures a patient
    has, a task holds at most one number for each day of the patient's life.
    """
    cultures = c.tables.table("microbiologyevents", ["subject_id", "chartdate", "spec_type_desc", "org_name"])
    positive = contains_all("spec_type_desc", c.params.specimen_words) & contains_all("org_name", c.params.organism_words)
    days = (cultures.filter(positive & F.col("chartdate").isNotNull())
            .select("subject_id", F.unix_date(calendar_date("chartdate")).alias("day")).distinct()
            .groupBy("subject_id").agg(F.sort_array(F.collect_list("day")).alias("days")))
    place = F.transform("days", lambda day, at: F.struct(day.alias("day"), at.alias("at")))
    none = F.expr("cast(array() as array<struct<day: int, at: int>>)")
    counted = F.aggregate(place, none, lambda known, now: F.when(
        (F.size(known) == 0) | (now["day"] - F.element_at(known, -1)["day"] >= repeat_days), F.concat(known, F.array(now))).otherwise(known))
    following = F.coalesce(F.get("counted", F.col("i") + 1)["at"], F.size("days"))
    return (days.withColumn("counted", counted).select("subject_id", "days", "counted", F.posexplode("counted").alias("i", "now"))
            .select("subject_id", F.date_from_unix_date("now.day").alias("isolate_date"), (F.col("i") + 1).cast("long").alias("isolate"),
                    (following - F.col("now.at") - 1).cast("long").alias("repeats")))


def folded(text: str) -> Column:
    """Lower-cased text without blanks around it."""
    return F.lower(F.trim(F.col(text)))


def antibiogram_rollup(c: SabCohort) -> DataFrame:
    """Patients tested and patients with a resistant result, by organism, specimen, antibiotic and year.

    Any of the four may be pooled and is then NULL, which gives sixteen kinds of rows. A patient
    counts once in each row, so subtotals can't be added up from smaller ones. Results other than
    S, I and R, and those without an organism or antibiotic, don't count.

    Results are reduced to one row per patient and combination before each is listed under its
    sixteen poolings, and once more within these, so no group holds a patient twice.
    """
    results = c.tables.table("microbiologyevents", ["subject_id", "chartdate", "spec_type_desc", "org_name", "ab_name", "interpretation"])
    aureus = contains_all("org_name", c.params.organism_words)
    told = F.upper(F.trim(F.col("interpretation")))
    tested = (results.filter(F.col("org_name").isNotNull() & F.col("ab_name").isNotNull() & told.isin("S", "I", "R"))
              .select("subject_id", F.when(aureus, F.lit(S_AUREUS)).otherwise(folded("org_name")).alias("organism"),
                      folded("spec_type_desc").alias("specimen"), folded("ab_name").alias("antibiotic"),
                      F.year("chartdate").cast("long").alias("year"), (told == "R").alias("resistant"))
              .groupBy("subject_id", *ANTIBIOGRAM_KEYS).agg(F.bool_or("resistant").alias("resistant")))
    pooled = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(ANTIBIOGRAM_KEYS) - 1))).alias("pooled")
    keys = [F.when(F.col("pooled").bitwiseAND(1 << i) == 0, F.col(key)).alias(key) for i, key in enumerate(ANTIBIOGRAM_KEYS)]
    per_patient = (tested.select("*", pooled).select("subject_id", "pooled", *keys, "resistant")
                   .groupBy("pooled", *ANTIBIOGRAM_KEYS, "subject_id").agg(F.bool_or("resistant").alias("resistant")))
    counts = per_patient.groupBy("pooled", *ANTIBIOGRAM_KEYS).agg(
        F.count("*").alias("patients"), F.count_if("resistant").alias("resistant"))
    return counts.select(*ANTIBIOGRAM_KEYS, "patients", "resistant", (F.col("resistant") / F.col("patients")).alias("share"))


def outbreak_clusters(c: SabCohort) -> DataFrame:
    """Stays with S. aureus in the blood that may belong to one outbreak.

    Two stays of different patients are linked if they overlap in time, resist a common antibiotic,
    and none resists an antibiotic to which the other is susceptible. One resistant result
    outweighs susceptible ones. Returns one row per linked stay: cluster (the lowest hadm_id that
    links lead to), hadm_id, subject_id, patients (in the cluster) and links (of this stay).

    A stay meets those that were admitted while it lasted, by antibiotic and day, so pairs are
    only formed of patients who were in hospital at the same time. A pair with several common
    antibiotics is kept for the first of them.
    """
    told = F.upper(F.trim(F.col("interpretation")))
    results = (c.positive_cultures(("ab_name", "interpretation")).filter(F.col("hadm_id").isNotNull())
               .groupBy(*ADMISSION, folded("ab_name").alias("ab")).agg(F.bool_or(told == "R").alias("r"), F.bool_or(told == "S").alias("s")))
    patterns = results.groupBy(*ADMISSION).agg(
        F.array_sort(F.collect_list(F.when(F.col("r"), F.col("ab")))).alias("resists"),
        F.collect_list(F.when(F.col("s") & ~F.coalesce("r", F.lit(False)), F.col("ab"))).alias("yields"))
    stays = durable(patterns.filter(F.size("resists") > 0)
                    .join(c.tables.table("admissions", [*ADMISSION, "admittime", "dischtime"]).distinct(), ADMISSION))
    listed = stays.withColumn("ab", F.explode("resists"))
    later = listed.select("ab", *[F.col(name).alias(f"later_{name}") for name in stays.columns])
    first_common = F.element_at(F.array_intersect("resists", "later_resists"), 1)
    in_order = (F.col("later_admittime") > F.col("admittime")) | (F.col("later_hadm_id") > F.col("hadm_id"))
    pairs = durable(interval_join(later, listed, ["ab"], "later_admittime", "admittime", "dischtime")
                    .filter((F.col("admittime") <= F.col("later_dischtime")) & in_order & (F.col("ab") == first_common)
                            & (F.col("subject_id") != F.col("later_subject_id"))
                            & ~F.arrays_overlap("resists", "later_yields") & ~F.arrays_overlap("yields", "later_resists"))
                    .select(F.col("hadm_id").alias("a"), F.col("later_hadm_id").alias("b")))
    links = pairs.select(F.explode(F.array("a", "b")).alias("hadm_id")).groupBy("hadm_id").agg(F.count("*").alias("links"))
    found = (links.join(components(pairs).select(F.col("id").alias("hadm_id"), F.col("root").alias("cluster")), "hadm_id")
             .join(stays.select("hadm_id", "subject_id").distinct(), "hadm_id"))
    sizes = found.groupBy("cluster").agg(F.count_distinct("subject_id").alias("patients"))
    return found.join(sizes, "cluster").select("cluster", "hadm_id", "subject_id", "patients", "links")
