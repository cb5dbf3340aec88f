"""What surrounds index events: recurrence, device exposure, readings before, stay after.

All read the cohort's index events and grow with the culture and procedure tables:

* culture recurrence: the first positive S. aureus blood culture of the same patient taken
  more than a set number of days (default 14) after an index event, in any admission or
  none. A repeat culture that late is the usual marker of relapse or reinfection rather
  than of the same episode.
* device exposure: for each early index event, how many separate device episodes its
  admission had and how many days a device was in place, overlapping or touching device
  intervals counted once. It grades the device criterion instead of answering yes or no.
* device days before the index event: the exposure at risk, the denominator of
  device-associated infection rates.
* features before the culture: a summary of every reading in the day before, for models.
* excess stay: days in hospital after a hospital-acquired infection beyond those of
  uninfected stays that had lasted as long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.timeops import add_days, epoch_micros, hour_boundaries
from cohortkit.operators.concepts import bounded_broadcast
from cohortkit.operators.temporal import calendar_window_join, interval_coverage, next_later_time
from cohortkit.plans.infection import ADMISSION, K, SabCohort

RECURRENCE_MIN_DAYS = 14
MICROS_PER_DAY = 86_400_000_000


def culture_recurrence(c: SabCohort, min_days: int = RECURRENCE_MIN_DAYS) -> DataFrame:
    """Index events followed by a positive culture of the same patient more than
    min_days after them: K, onset, the first such culture time and the hour boundaries
    to it. Index events with no such culture give no row.

    Each index event becomes a source point at sab_time + min_days on the patient's
    timeline and each positive culture a target point; the as-of step finds the first
    target strictly later, bucketed by time so a patient with many cultures is spread
    over tasks instead of pairing every event with every culture.
    """
    shifted = "_after"
    index = (c.index_events
             .select(*K, F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("early"))
                     .alias("onset"))
             .withColumn(shifted, add_days("sab_time", min_days)))
    cultures = (c.positive_cultures(())
                .filter(F.col("subject_id").isNotNull() & F.col("sab_time").isNotNull())
                .select("subject_id", F.col("sab_time").alias(shifted),
                        F.lit(False).alias("_src"), F.lit(True).alias("_tgt")))
    points = (index.select("subject_id", shifted, F.lit(True).alias("_src"),
                           F.lit(False).alias("_tgt"))
              .unionByName(cultures))
    nxt = next_later_time(points, ["subject_id"], shifted, F.col("_src"), F.col("_tgt"),
                          "recurrence_time", bucket_hours=c.params.time_bucket_hours)
    return (index.join(nxt, ["subject_id", shifted], "inner")
            .select(*K, "onset", "recurrence_time",
                    hour_boundaries("sab_time", "recurrence_time").alias("recurrence_hours")))


def device_exposure(c: SabCohort) -> DataFrame:
    """Every early index event with the merged device episodes of its admission and the
    days a device was in place (0 and 0.0 when the admission has none)."""
    early = c.early_onset_index.select(*K)
    devices = (c.device_intervals(())
               .join(early.select(*ADMISSION).distinct(), ADMISSION, "left_semi"))
    coverage = interval_coverage(devices, ADMISSION, "starttime", "endtime",
                                 bucket_hours=c.params.time_bucket_hours)
    return (early.join(coverage, ADMISSION, "left")
            .select(*K,
                    F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("device_episodes"),
                    (F.coalesce(F.col("covered_us"), F.lit(0)).cast("double")
                     / F.lit(float(MICROS_PER_DAY))).alias("device_days")))


def index_event_resistance(c: SabCohort) -> DataFrame:
    """Each labelled index event as Resistant, Susceptible or Not tested to methicillin.

    Oxacillin results of the patient's positive cultures at that time in that admission
    decide; one resistant result outweighs susceptible ones. Results are reduced to one row
    per culture time before they are joined."""
    def told(column: str):
        return F.upper(F.trim(column))

    tested = (c.positive_cultures(("ab_name", "interpretation")).filter(told("ab_name") == "OXACILLIN")
              .groupBy(*K).agg(F.max(told("interpretation") == "R").alias("_r"), F.max(told("interpretation") == "S").alias("_s")))
    return (c.acquisition_labels.join(tested, K, "left")
            .withColumn("resistance", F.when(F.col("_r"), "Resistant").when(F.col("_s"), "Susceptible").otherwise("Not tested"))
            .drop("_r", "_s"))


def device_days_before_index(c: SabCohort) -> DataFrame:
    """Every early index event with the days a device was in place in its admission before
    the culture (device_days; 0.0 if never), overlapping devices counted once."""
    early = c.early_onset_index.select(*K)
    before = (early.join(c.device_intervals(()).distinct(), ADMISSION, "inner")
              .filter(F.col("starttime") < F.col("sab_time"))
              .filter(F.col("endtime") >= F.col("starttime"))
              .withColumn("endtime", F.least("endtime", "sab_time")))
    covered = interval_coverage(before, K, "starttime", "endtime", bucket_hours=c.params.time_bucket_hours)
    return (early.join(covered, K, "left")
            .select(*K, (F.coalesce(F.col("covered_us"), F.lit(0)) / F.lit(float(MICROS_PER_DAY)))
                    .alias("device_days")))


def of_index_patients(c: SabCohort, readings: DataFrame) -> DataFrame:
    """Readings of patients with an index event, whatever the stay. The patients are counted first, and
    broadcast if they are few enough, so readings of all others are dropped where they are read."""
    patients = c.index_events.select("subject_id").distinct()
    return readings.join(bounded_broadcast(patients, 64 * patients.count()), "subject_id", "left_semi")


def pre_culture_features(c: SabCohort) -> DataFrame:
    """Summary of each item's readings in the 24 hours before each index event.

    One row per event, source (chart or lab), item and unit: number of readings, lowest,
    median, highest and latest value (the lowest of several at the last time). Readings of
    the patient count in whatever stay; repeated ones count once. The day's readings are
    met by patient and date, so a patient with very many is spread over the dates.
    """
    wanted = ["subject_id", "itemid", "valueuom", "charttime", "valuenum"]
    readings = None
    for source, name in (("chart", "chartevents"), ("lab", "labevents")):
        part = c.tables.table(name, wanted).select(F.lit(source).alias("source"), *wanted)
        readings = part if readings is None else readings.unionByName(part)
    readings = of_index_patients(c, readings.filter(F.col("valuenum").isNotNull() & ~F.isnan("valuenum")))
    events = c.index_events.select(*K)
    near = (calendar_window_join(events, readings, ["subject_id"], "sab_time", "charttime", 1, 0)
            .filter((F.col("charttime") < F.col("sab_time")) & (F.col("charttime") >= add_days("sab_time", -1)))
            .distinct())
    latest = F.min(F.struct((-epoch_micros("charttime")).alias("ago"), F.col("valuenum").alias("value")))
    return near.groupBy(*K, "source", "itemid", "valueuom").agg(
        F.count("*").alias("readings"), F.min("valuenum").alias("lowest"), F.median("valuenum").alias("median"),
        F.max("valuenum").alias("highest"), latest["value"].alias("latest"))


def excess_stay(c: SabCohort) -> DataFrame:
    """Days in hospital after each hospital-acquired infection, against uninfected stays.

    Controls are the stays of the same admission type without a positive culture that had
    lasted at least as long as the infected one when the culture was taken. Returns K,
    controls (their number), remaining_days, control_days (their mean further stay) and
    excess_days; the last two are NULL without controls.

    Nothing pairs events with controls: stays are counted by length, and running totals
    from the longest down, first inside a day of length and then over days, give each
    event the number and total length of all stays as long as its own.
    """
    stays = (c.tables.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime", "admission_type"])
             .filter(F.col("admittime").isNotNull() & F.col("dischtime").isNotNull()))
    infected = (c.hospital_acquired.join(stays.distinct(), ADMISSION, "inner")
                .filter(F.col("sab_time").between(F.col("admittime"), F.col("dischtime")))
                .select(*K, "admission_type",
                        (epoch_micros("sab_time") - epoch_micros("admittime")).alias("_us"),
                        (epoch_micros("dischtime") - epoch_micros("sab_time")).alias("_left")))
    positive = c.positive_cultures(()).filter(F.col("hadm_id").isNotNull()).select("hadm_id").distinct()
    length = (epoch_micros("dischtime") - epoch_micros("admittime")).alias("_us")
    controls = (stays.join(positive, "hadm_id", "left_anti").select("admission_type", length)
                .filter(F.col("admission_type").isNotNull() & (F.col("_us") >= 0))
                .groupBy("admission_type", "_us").agg(F.count("*").alias("_n"))
                .withColumn("_total", F.col("_us").cast("decimal(38,0)") * F.col("_n")))

    kind = ["admission_type", "_day"]
    day = F.floor(F.col("_us") / F.lit(MICROS_PER_DAY)).cast("long")
    wanted = infected.select("admission_type", "_us").distinct()
    points = (controls.unionByName(wanted.withColumn("_n", F.lit(0).cast("long"))
                                   .withColumn("_total", F.lit(0).cast("decimal(38,0)")))
              .withColumn("_day", day).groupBy(*kind, "_us")
              .agg(F.sum("_n").alias("_n"), F.sum("_total").cast("decimal(38,0)").alias("_total")))
    down = Window.partitionBy(*kind).orderBy(F.col("_us").desc()).rowsBetween(Window.unboundedPreceding, 0)
    longer = (Window.partitionBy("admission_type").orderBy(F.col("_day").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    days = (points.groupBy(*kind).agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
            .select(*kind, F.coalesce(F.sum("_n").over(longer), F.lit(0)).alias("_more"),
                    F.coalesce(F.sum("_total").over(longer), F.lit(0)).alias("_more_total")))
    as_long = (points.select(*kind, "_us", F.sum("_n").over(down).alias("_n"), F.sum("_total").over(down).alias("_total"))
               .join(days, kind, "inner")
               .select("admission_type", "_us", (F.col("_n") + F.col("_more")).alias("controls"),
                       (F.col("_total") + F.col("_more_total")).cast("double").alias("_total")))
    per_day = F.lit(float(MICROS_PER_DAY))
    remaining = F.col("_left") / per_day
    control = F.when(F.col("controls") > 0, (F.col("_total") / F.col("controls") - F.col("_us")) / per_day)
    return (infected.join(as_long, ["admission_type", "_us"], "left")
            .select(*K, F.coalesce("controls", F.lit(0)).cast("long").alias("controls"),
                    remaining.alias("remaining_days"), control.alias("control_days"),
                    (remaining - control).alias("excess_days")))
