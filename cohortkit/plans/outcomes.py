"""What follows infections, and how severe they are.

* survival in hospital from the first positive culture, discharge ending the observation.
* matched controls for case-control studies, each used once.
* care sequences: a device removed after the culture, then low pressure, then recovery.
* pressure burden: how long and how deep pressure lay below a threshold in each ICU stay.
* hourly course of all measurements around each index event.
* baseline table: hospital- against community-acquired infections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.timeops import add_days, epoch_micros, minute_boundaries, time_bucket
from cohortkit.operators.concepts import restrict_to
from cohortkit.operators.temporal import calendar_window_join, next_later_time
from cohortkit.plans.corrections import first_positive_culture, merged_hypotension_episodes
from cohortkit.plans.followup import index_event_resistance, of_index_patients
from cohortkit.plans.infection import ADMISSION, COMMUNITY, HOSPITAL, K, SabCohort
from cohortkit.session import durable

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
CONTROLS = 4
STEP_HOURS = 48
PRESSURE_RANGE = (20, 300)  # possible systolic pressures, in mmHg
STAY = ["subject_id", "hadm_id", "stay_id"]


def infections_in_stay(c: SabCohort) -> DataFrame:
    """First positive culture of each admission, if taken during the stay, with its label and the stay's columns."""
    stays = c.tables.table("admissions", [*ADMISSION, "admittime", "dischtime", "admission_type", "hospital_expire_flag"]).distinct()
    return (first_positive_culture(c).select(*K).join(c.acquisition_labels, K, "inner").join(stays, ADMISSION, "inner")
            .filter(F.col("sab_time").between(F.col("admittime"), F.col("dischtime"))))


def survival_after_infection(c: SabCohort) -> DataFrame:
    """Product-limit survival in hospital after infection, for each way it was acquired.

    One row per type and day (complete 24 hours after the culture) on which a stay ended: at_risk,
    deaths, discharges and survival, the product of 1 - deaths / at_risk up to that day.
    Discharge ends the observation and leaves survival as it is.

    Stays are counted by day first, so the running sums see one row per day, not per patient.
    """
    followed = epoch_micros("dischtime") - epoch_micros("sab_time")
    died = F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False))
    days = (infections_in_stay(c).groupBy("sab_type", F.floor(followed / F.lit(MICROS_PER_DAY)).cast("long").alias("day"))
            .agg(F.count_if(died).alias("deaths"), F.count_if(~died).alias("discharges")))
    by_type = Window.partitionBy("sab_type")
    left = by_type.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    until = by_type.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("at_risk", F.sum(F.col("deaths") + F.col("discharges")).over(left))
            .select("sab_type", "day", "at_risk", "deaths", "discharges",
                    F.product(1 - F.col("deaths") / F.col("at_risk")).over(until).alias("survival")))


def matched_controls(c: SabCohort, per_case: int = CONTROLS) -> DataFrame:
    """Uninfected stays for each hospital-acquired infection, none used twice.

    A control is a stay of another patient with the same admission type and no positive culture
    that lasted at least as long as the infected stay had at the culture. Pairs are taken in
    order of the time between both admissions, then of the case's and the control's hadm_id,
    as long as the case has fewer than `per_case` controls and the control is free.
    Returns K, control_subject_id, control_hadm_id and gap_days.

    The order runs over all pairs, but they are neither all built nor sorted. Pairs come in bands of
    growing distance, and each band only pairs cases and controls that nearer ones left over. Within
    a band, a pair is settled as soon as it is the best one left for its control and among the best ones
    its case still needs: nothing before it in the order could take either. Each round settles
    all such pairs at once.
    """
    stays = (c.tables.table("admissions", [*ADMISSION, "admittime", "dischtime", "admission_type"]).distinct()
             .filter(F.col("admission_type").isNotNull()))
    positive = c.positive_cultures(()).filter(F.col("hadm_id").isNotNull()).select("hadm_id").distinct()
    lasted = epoch_micros("dischtime") - epoch_micros("admittime")
    cases = durable(infections_in_stay(c).filter(F.col("sab_type") == HOSPITAL)
                    .select(*K, "admission_type", epoch_micros("admittime").alias("at"),
                            (epoch_micros("sab_time") - epoch_micros("admittime")).alias("needed"), F.lit(per_case).alias("places")))
    controls = durable(stays.join(positive, "hadm_id", "left_anti").filter(lasted >= 0)
                       .select(F.col("subject_id").alias("control_subject_id"), F.col("hadm_id").alias("control_hadm_id"),
                               "admission_type", epoch_micros("admittime").alias("control_at"), lasted.alias("lasted")))

    size = controls.agg(F.count("*").alias("n"), F.min("control_at").alias("first"), F.max("control_at").alias("last")).first()
    ends = cases.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    empty = cases.select(*K, F.lit(0).cast("long").alias("control_subject_id"), F.lit(0).cast("long").alias("control_hadm_id"),
                         F.lit(0).cast("long").alias("gap")).limit(0)
    matched = [empty]
    if size["n"] and ends["first"] is not None:
        span = max(size["last"], ends["last"]) - min(size["first"], ends["first"])
        near, far = 0, max(MICROS_PER_HOUR, 16 * span // size["n"])
        while near <= span and not (cases.isEmpty() or controls.isEmpty()):
            found = _matched_within(cases, controls, near, far)
            matched.append(found)
            taken = found.groupBy("hadm_id").agg(F.count("*").alias("n"))
            cases = durable(cases.join(taken, "hadm_id", "left").withColumn("places", F.col("places") - F.coalesce("n", F.lit(0)))
                            .drop("n").filter(F.col("places") > 0))
            controls = durable(controls.join(found.select("control_hadm_id"), "control_hadm_id", "left_anti"))
            near, far = far, 8 * far
    return reduce(DataFrame.unionByName, matched).select(
        *K, "control_subject_id", "control_hadm_id", (F.col("gap") / F.lit(float(MICROS_PER_DAY))).alias("gap_days"))


def _matched_within(cases: DataFrame, controls: DataFrame, near: int, far: int) -> DataFrame:
    """Settled pairs whose admissions lie `near` to less than `far` microseconds apart."""
    def length_class(micros: str) -> Column:  # doubles with each class
        return F.floor(F.log2(F.col(micros) / F.lit(MICROS_PER_DAY) + 1)).cast("int")

    bucket = F.floor(F.col("at") / F.lit(far)).cast("long")
    # both sides meet by time and by length, so a case never meets the many stays that were too short
    asking = cases.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))).withColumn("long", length_class("needed"))
    offered = (controls.withColumn("bucket", F.floor(F.col("control_at") / F.lit(far)).cast("long"))
               .withColumn("long", F.explode(F.sequence(F.lit(0), length_class("lasted")))))
    gap = F.abs(F.col("at") - F.col("control_at"))
    pairs = durable(asking.join(offered, ["admission_type", "bucket", "long"])
                    .filter((gap >= near) & (gap < far) & (F.col("lasted") >= F.col("needed")) & (F.col("subject_id") != F.col("control_subject_id")))
                    .select(*K, "places", "control_subject_id", "control_hadm_id", gap.alias("gap")))
    settled = [pairs.drop("places").limit(0)]
    order = Window.partitionBy("hadm_id").orderBy("gap", "control_hadm_id")
    while not pairs.isEmpty():
        best = pairs.groupBy("control_hadm_id").agg(F.min(F.struct("gap", "hadm_id")).alias("best"))
        wanted = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.col("places"))
        agreed = durable(wanted.join(best, "control_hadm_id").filter(F.struct("gap", "hadm_id") == F.col("best"))
                         .select(*pairs.columns))
        settled.append(agreed.drop("places"))
        taken = agreed.groupBy("hadm_id").agg(F.count("*").alias("n"))
        pairs = durable(pairs.join(agreed.select("control_hadm_id"), "control_hadm_id", "left_anti").join(taken, "hadm_id", "left")
                        .withColumn("places", F.col("places") - F.coalesce("n", F.lit(0))).drop("n").filter(F.col("places") > 0))
    return durable(reduce(DataFrame.unionByName, settled))


def care_sequence(c: SabCohort, step_hours: int = STEP_HOURS) -> DataFrame:
    """Index events after which a device was removed, pressure fell and then recovered.

    The device was in place at the culture and left before a spell of low pressure began (or at that time);
    each step takes at most `step_hours`. Returns K, removal_time, spell_start and recovery_time
    of the earliest removal with such a spell, and of the earliest spell after it.

    Removals meet spells on a common timeline of the admission, each the next one after it,
    so they are never paired with each other.
    """
    step = F.make_dt_interval(hours=F.lit(step_hours))
    events = c.index_events.select(*K)
    devices = c.device_intervals(()).select(*ADMISSION, "starttime", F.col("endtime").alias("removal_time")).distinct()
    removals = (events.join(devices, ADMISSION)
                .filter((F.col("starttime") <= F.col("sab_time")) & (F.col("sab_time") < F.col("removal_time"))
                        & (F.col("removal_time") <= F.col("sab_time") + step))
                .select(*K, "removal_time").distinct())
    spells = (merged_hypotension_episodes(c, events).filter(F.col("recovery_time") <= F.col("spell_start") + step)
              .select(*ADMISSION, "spell_start", "recovery_time"))
    # the next spell is strictly later than its source, so removals are placed a microsecond earlier
    before = F.col("removal_time") - F.expr("interval 0.000001 second")
    points = (removals.select(*ADMISSION, before.alias("at"), F.lit(True).alias("removed")).distinct()
              .unionByName(spells.select(*ADMISSION, F.col("spell_start").alias("at"), F.lit(False).alias("removed"))))
    following = next_later_time(points, ADMISSION, "at", F.col("removed"), ~F.col("removed"), "spell_start", c.params.time_bucket_hours)
    return (removals.withColumn("at", before).join(following, [*ADMISSION, "at"])
            .filter(F.col("spell_start") <= F.col("removal_time") + step)
            .groupBy(*K).agg(F.min(F.struct("removal_time", "spell_start")).alias("s")).select(*K, "s.*")
            .join(spells, [*ADMISSION, "spell_start"]).select(*K, "removal_time", "spell_start", "recovery_time"))


def pressure_burden(c: SabCohort, threshold: float | None = None) -> DataFrame:
    """Time and area of systolic pressure below a threshold in each ICU stay.

    Impossible readings are left out, and of several at one time the lowest counts. Pressure runs
    straight from one reading to the next. Returns STAY, observed_hours, low_hours, burden
    (mmHg times hours below the threshold) and mean_depth (burden per observed hour).

    Each reading needs only the one before it. That is found among the readings of the same day, or is the
    last one of an earlier day, so a stay with very many readings spreads over its days.
    """
    limit = F.lit(float(c.params.low_systolic_below if threshold is None else threshold))
    charts = c.tables.table("chartevents", [*STAY, "itemid", "charttime", "valuenum"])
    readings = (restrict_to(charts, c.systolic_concepts, "itemid", c.dictionary_bytes("d_items"))
                .filter(F.col("valuenum").between(*PRESSURE_RANGE) & F.col("charttime").isNotNull())
                .withColumn("bucket", time_bucket("charttime", c.params.time_bucket_hours))
                .groupBy(*STAY, "bucket", epoch_micros("charttime").alias("at")).agg(F.min("valuenum").alias("value")))
    point = F.struct("at", "value")
    last = readings.groupBy(*STAY, "bucket").agg(F.max(point).alias("last"))
    carried = last.select(*STAY, "bucket", F.lag("last").over(Window.partitionBy(*STAY).orderBy("bucket")).alias("carried"))
    inside = F.lag(point).over(Window.partitionBy(*STAY, "bucket").orderBy("at"))
    steps = (readings.withColumn("inside", inside).join(carried, [*STAY, "bucket"])
             .withColumn("before", F.coalesce("inside", "carried")))
    lowest, highest = F.least("value", "before.value"), F.greatest("value", "before.value")
    hours = (F.col("at") - F.col("before.at")) / F.lit(float(MICROS_PER_HOUR))
    below = F.when(lowest >= limit, 0.0).when(highest <= limit, hours).otherwise(hours * (limit - lowest) / (highest - lowest))
    area = F.when(lowest >= limit, 0.0).when(highest <= limit, hours * (limit - (lowest + highest) / 2)).otherwise(below * (limit - lowest) / 2)
    sums = steps.groupBy(*STAY).agg(
        ((F.max("at") - F.min("at")) / F.lit(float(MICROS_PER_HOUR))).alias("observed_hours"),
        F.coalesce(F.sum(below), F.lit(0.0)).alias("low_hours"), F.coalesce(F.sum(area), F.lit(0.0)).alias("burden"))
    return sums.withColumn("mean_depth", F.when(F.col("observed_hours") > 0, F.col("burden") / F.col("observed_hours")))


def hourly_vital_course(c: SabCohort, hours_before: int = 24, hours_after: int = 48) -> DataFrame:
    """Hour-by-hour values of every bedside measurement around each index event.

    One row per event, item, unit and hour, from the first hour with a reading to the last. value is the latest
    reading so far (the lowest of several at one time), readings those of the hour itself, 0 where
    the value is carried over. The patient's readings count in whatever stay.

    Hours without readings come from the hour before them, which knows how many follow.
    """
    series = [*K, "itemid", "valueuom"]
    events = c.index_events.select(*K)
    charts = c.tables.table("chartevents", ["subject_id", "itemid", "valueuom", "charttime", "valuenum"])
    readings = of_index_patients(c, charts.filter(F.col("valuenum").isNotNull() & ~F.isnan("valuenum")))
    since = epoch_micros("charttime") - epoch_micros("sab_time")
    near = (calendar_window_join(events, readings, ["subject_id"], "sab_time", "charttime", -(-hours_before // 24), -(-hours_after // 24))
            .withColumn("hour", F.floor(since / F.lit(MICROS_PER_HOUR)).cast("long"))
            .filter(F.col("hour").between(-hours_before, hours_after - 1)).distinct())
    latest = F.min(F.struct((-epoch_micros("charttime")).alias("ago"), F.col("valuenum").alias("value")))
    read = near.groupBy(*series, "hour").agg(latest["value"].alias("value"), F.count("*").alias("n"))
    following = F.lead("hour").over(Window.partitionBy(*series).orderBy("hour"))
    return (read.withColumn("until", F.coalesce(following - 1, F.col("hour")))
            .select(*series, F.col("hour").alias("read_at"), F.explode(F.sequence("hour", "until")).alias("hour"), "value", "n")
            .select(*series, "hour", "value", F.when(F.col("hour") == F.col("read_at"), F.col("n")).otherwise(0).alias("readings")))


def cohort_baseline_table(c: SabCohort, readmission_days: int = 30) -> DataFrame:
    """Hospital- against community-acquired infections, one row per characteristic.

    hospital_mean and community_mean are means over the infections (shares for yes-or-no
    characteristics), difference is their distance in pooled standard deviations. Both are NULL where
    they aren't defined. The characteristics are stay_days, died, readmitted (within 30 days after
    discharge), resistant (to methicillin), coded (with a listed diagnosis) and low_pressure (in a spell
    that lasts another hour or more).
    """
    infected = durable(infections_in_stay(c))
    again = c.tables.table("admissions", ["subject_id", "admittime"]).withColumnRenamed("admittime", "next_admittime")
    readmitted = (calendar_window_join(infected.select(*K, "dischtime"), again, ["subject_id"], "dischtime", "next_admittime", 0, readmission_days)
                  .filter((F.col("next_admittime") > F.col("dischtime")) & (F.col("next_admittime") <= add_days("dischtime", readmission_days))))
    remaining = minute_boundaries("sab_time", "recovery_time") >= F.lit(c.params.min_remaining_min)
    low = (infected.select(*K).join(merged_hypotension_episodes(c, infected), ADMISSION)
           .filter((F.col("spell_start") <= F.col("sab_time")) & remaining))
    found = {
        "readmitted": (readmitted, K), "resistant": (index_event_resistance(c).filter(F.col("resistance") == "Resistant"), K),
        "coded": (c.diagnosis_code_match, ADMISSION), "low_pressure": (low, K),
    }
    rows = infected.select(*K, "sab_type", ((epoch_micros("dischtime") - epoch_micros("admittime")) / F.lit(float(MICROS_PER_DAY))).alias("stay_days"),
                           F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).cast("double").alias("died"))
    for name, (marked, key) in found.items():
        rows = (rows.join(marked.select(*key).distinct().withColumn(name, F.lit(1.0)), key, "left").fillna(0.0, [name]))
    names = ["stay_days", "died", *found]
    of = {"hospital": F.col("sab_type") == HOSPITAL, "community": F.col("sab_type") == COMMUNITY}
    sums = rows.agg(*[f(F.when(is_type, F.col(name))).alias(f"{name}_{kind}_{label}") for name in names for kind, is_type in of.items()
                      for f, label in ((F.mean, "mean"), (F.var_pop, "var"))])
    means = [F.struct(F.lit(name).alias("characteristic"), *[F.col(f"{name}_{kind}_{label}").alias(f"{kind}_{label}") for kind in of for label in ("mean", "var")])
             for name in names]
    pooled = F.sqrt((F.col("hospital_var") + F.col("community_var")) / 2)
    return (sums.select(F.inline(F.array(*means)))
            .select("characteristic", "hospital_mean", "community_mean",
                    F.when(pooled > 0, (F.col("hospital_mean") - F.col("community_mean")) / pooled).alias("difference")))
