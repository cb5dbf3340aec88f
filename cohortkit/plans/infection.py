"""Staphylococcus aureus bacteraemia (SAB): index events, acquisition criteria, labels,
sustained hypotension and the flagship cohort.

The phenotype, stage by stage:

1. Positive cultures: blood specimens growing S. aureus, by keyword.
2. Index events: per admission, the first positive culture taken more than 48 hours after
   admission (late onset) and, separately, the first taken at most 48 hours after
   (early onset, no lower bound). An admission can have one of each.
3. Early events meet a hospital-acquisition criterion when a device is in place at the
   culture, a surgical code exists and the culture is 1 to 30 days after admission, a
   device procedure starts within 48 hours either way, or neutrophil counts are low on
   two or more calendar days within three days of the culture.
4. Late events, and early events meeting a criterion, are hospital-acquired (HA); other
   early events are community-acquired (CA).
5. HA events are kept only inside a sustained low systolic pressure spell within the stay,
   enriched with their evidence and a diagnosis-code flag; every CA event is appended.

All stages are lazy DataFrames. The key of an index event is K = (subject_id, hadm_id,
sab_time); index frames are unique on K, so evidence is reduced to one row per K before
it is joined anywhere and several devices or procedures never multiply rows.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.text import contains_all
from cohortkit.functions.timeops import add_days, calendar_date, minute_boundaries
from cohortkit.operators.concepts import (
    bounded_broadcast,
    code_list_predicate,
    keyword_concepts,
    keyword_filter,
    restrict_to,
)
from cohortkit.operators.relational import pad_to_schema
from cohortkit.operators.temporal import (
    calendar_window_join,
    hour_band_join,
    interval_join,
    time_to_recovery,
)
from cohortkit.plans.params import DEFAULT_PARAMS, PhenotypeParams
from cohortkit.sources.tables import ClinicalTables

K = ["subject_id", "hadm_id", "sab_time"]
ADMISSION = ["subject_id", "hadm_id"]

HOSPITAL = "Hospital-Acquired"
COMMUNITY = "Community-Acquired"

COHORT_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("sab_time", T.TimestampNTZType()),
    T.StructField("hypotension_starts", T.TimestampNTZType()),
    T.StructField("hypotension_recover", T.TimestampNTZType()),
    T.StructField("hypotension_duration_min", T.LongType()),
    T.StructField("presence_of_device", T.StringType()),
    T.StructField("estimated_surgery_min_time", T.TimestampNTZType()),
    T.StructField("invasive_happened_min_time", T.TimestampNTZType()),
    T.StructField("low_anc_days", T.LongType()),
    T.StructField("has_relevant_icd", T.BooleanType()),
    T.StructField("sab_type", T.StringType()),
])

# Dictionary tables: lookups whose sizes bound every concept set.
DICTIONARIES = ("d_items", "d_labitems", "d_icd_procedures")

# Constants of a community-acquired cohort row; every other evidence column is NULL.
COMMUNITY_ROW = {"presence_of_device": "No", "has_relevant_icd": False, "sab_type": COMMUNITY}


class SabCohort:
    """The SAB phenotype over one set of clinical tables."""

    def __init__(self, tables: ClinicalTables, params: PhenotypeParams = DEFAULT_PARAMS,
                 reuse_intermediates: bool = True, device_items: DataFrame | None = None):
        """device_items, when given, replaces the device concept set; it lets a run over
        a subset of patients keep device status, which belongs to the item, from all
        procedure rows."""
        self.tables = tables
        self.params = params
        self.reuse_intermediates = reuse_intermediates
        self._device_items = device_items
        self._bounds: dict[str, int] = {}
        self._kept: list[DataFrame] = []

    def _reused(self, df: DataFrame) -> DataFrame:
        """Keep a small intermediate that several stages read (memory, spilling to disk;
        lost blocks are recomputed from lineage). Spark finds kept rows by their plan, so a
        mark of its own keeps each cohort from reading rows of an earlier one, whose input
        files may have changed since."""
        if self.reuse_intermediates:
            own = df.withColumn("_cohort", F.lit(uuid.uuid4().hex)).drop("_cohort")
            self._kept.append(own.persist(StorageLevel.MEMORY_AND_DISK))
            return own
        return df

    def fill(self) -> None:
        """Compute the kept index events and evidence now. Spark takes kept rows that aren't there
        yet for huge, and then reads all charts once more to build a filter for them."""
        if self.reuse_intermediates:
            self.evidence.count()

    def release(self) -> None:
        """Drop the kept intermediates of this cohort."""
        for df in self._kept:
            df.unpersist()

    # -- dictionary bounds -------------------------------------------------------------

    def dictionary_bytes(self, name: str) -> int:
        """Size of a dictionary table in memory: the proven bound of any concept set drawn
        from it. The three dictionaries are measured together in one small job."""
        if name not in self._bounds:
            self._bounds.update(self.tables.table_bytes(DICTIONARIES))
        return self._bounds[name]

    # -- index events ------------------------------------------------------------------

    def positive_cultures(self, extra: tuple[str, ...] = ("microevent_id",)) -> DataFrame:
        """Every culture row of a blood specimen growing S. aureus; sab_time = charttime."""
        p = self.params
        micro = self.tables.table(
            "microbiologyevents",
            [*extra, "subject_id", "hadm_id", "charttime", "spec_type_desc", "org_name"],
        )
        keep = contains_all("spec_type_desc", p.specimen_words) & contains_all("org_name", p.organism_words)
        return micro.filter(keep).select(*extra, "subject_id", "hadm_id",
                                         F.col("charttime").alias("sab_time"))

    @cached_property
    def timed_cultures(self) -> DataFrame:
        """Positive cultures joined to their admission by hadm_id, with onset minutes
        (minute boundaries from admittime to the culture).

        A culture repeats for each antibiotic tested; it is reduced to one row before the
        shuffle by admission, so an admission with very many rows stays small."""
        cultures = self.positive_cultures(()).filter(
            F.col("hadm_id").isNotNull() & F.col("sab_time").isNotNull()).distinct()
        admissions = self.tables.table("admissions", ["hadm_id", "admittime"])
        return (cultures.join(admissions, "hadm_id", "inner")
                .withColumn("onset_min", minute_boundaries("admittime", "sab_time"))
                .filter(F.col("onset_min").isNotNull()))

    def onset_index(self, cutoff_min: int | None = None) -> DataFrame:
        """First culture per admission within each onset branch: K, admittime, is_late."""
        cutoff = self.params.onset_cutoff_min if cutoff_min is None else cutoff_min
        return (self.timed_cultures
                .withColumn("is_late", F.col("onset_min") > F.lit(cutoff))
                .groupBy("subject_id", "hadm_id", "admittime", "is_late")
                .agg(F.min("sab_time").alias("sab_time")))

    @cached_property
    def index_events(self) -> DataFrame:
        """Both onset branches, at most two rows per admission. Every criterion, label
        and report reads them, so they are kept after their first computation instead of
        rescanning the cultures once per reader."""
        return self._reused(self.onset_index())

    @cached_property
    def late_onset_index(self) -> DataFrame:
        return (self.index_events.filter(F.col("is_late"))
                .select("subject_id", "hadm_id", "sab_time", "admittime"))

    @cached_property
    def early_onset_index(self) -> DataFrame:
        return (self.index_events.filter(~F.col("is_late"))
                .select("subject_id", "hadm_id", "sab_time", "admittime"))

    # -- criterion 1: indwelling device ------------------------------------------------

    @cached_property
    def device_concepts(self) -> DataFrame:
        """Items ever recorded under a device order category and present in d_items."""
        if self._device_items is not None:
            return self._device_items
        events = self.tables.table("procedureevents", ["itemid", "ordercategoryname"])
        items = keyword_concepts(events, "itemid", "ordercategoryname",
                                 any_of=self.params.device_category_words)
        known = self.tables.table("d_items", ["itemid"])
        return items.join(bounded_broadcast(known, self.dictionary_bytes("d_items")),
                          "itemid", "left_semi")

    def device_intervals(self, extra: tuple[str, ...] = ("orderid",)) -> DataFrame:
        """Every procedure row of a device item, whatever its own category."""
        events = self.tables.table(
            "procedureevents",
            [*extra, "subject_id", "hadm_id", "itemid", "starttime", "endtime"],
        )
        return restrict_to(events, self.device_concepts, "itemid", self.dictionary_bytes("d_items"))

    @cached_property
    def criterion_device(self) -> DataFrame:
        """Early index events taken while a device of the same admission is in place."""
        early = self.early_onset_index.select(*K)
        devices = self.device_intervals(()).distinct()
        # At most one early event per admission, so the point side needs no time bucket.
        pairs = interval_join(early, devices, ADMISSION, "sab_time", "starttime", "endtime",
                              bucket_hours=None)
        return pairs.select(*K, "itemid", F.col("starttime").alias("device_start"),
                            F.col("endtime").alias("device_end")).distinct()

    # -- criterion 2: recent surgery ---------------------------------------------------

    @cached_property
    def surgical_procedures(self) -> DataFrame:
        """Coded procedures with a surgical title, surgery time imputed as admission + 1 day."""
        p = self.params
        codes = self.tables.table("procedures_icd", ["subject_id", "hadm_id", "icd_code"])
        titles = keyword_filter(self.tables.table("d_icd_procedures", ["icd_code", "long_title"]),
                                "long_title", any_of=p.surgery_title_words)
        admissions = self.tables.table("admissions", ["hadm_id", "admittime"])
        return (codes.join(bounded_broadcast(titles, self.dictionary_bytes("d_icd_procedures")),
                           "icd_code", "inner")
                .join(admissions, "hadm_id", "inner")
                .select("subject_id", "hadm_id", "icd_code", "admittime",
                        add_days("admittime", p.surgery_offset_days).alias("surgery_time"),
                        F.col("long_title").alias("procedure_name")))

    @cached_property
    def criterion_surgery(self) -> DataFrame:
        """Early events of admissions with a surgical code, 1 to 30 days after admission."""
        p = self.params
        lo, hi = p.surgery_window_days
        early = self.early_onset_index.filter(
            F.col("sab_time").between(add_days("admittime", lo), add_days("admittime", hi)))
        names = self.surgical_procedures.select(*ADMISSION, "procedure_name").distinct()
        return (early.join(names, ADMISSION, "inner")
                .select(*K, "admittime",
                        add_days("admittime", p.surgery_offset_days).alias("estimated_surgery_time"),
                        "procedure_name")
                .distinct())

    # -- criterion 3: invasive procedure within 48 hours -------------------------------

    @cached_property
    def criterion_invasive(self) -> DataFrame:
        """Early events with a device procedure starting within 48 hour boundaries."""
        early = self.early_onset_index.select(*K)
        starts = self.device_intervals(()).select(*ADMISSION, "starttime", "itemid")
        pairs = hour_band_join(early, starts, ADMISSION, "sab_time", "starttime",
                               self.params.invasive_window_hours)
        return pairs.select("subject_id", "hadm_id", "starttime", "itemid", "sab_time").distinct()

    # -- criterion 4: neutropenia ------------------------------------------------------

    @cached_property
    def neutrophil_concepts(self) -> DataFrame:
        return keyword_concepts(self.tables.table("d_labitems", ["itemid", "label"]), "itemid",
                                "label", all_of=self.params.neutrophil_label_words)

    def neutrophil_results(self, extra: tuple[str, ...] = ("labevent_id",),
                           more: tuple[str, ...] = ()) -> DataFrame:
        """Laboratory rows of absolute neutrophil count items."""
        labs = self.tables.table(
            "labevents", [*extra, "subject_id", "itemid", "charttime", "valuenum", *more])
        return restrict_to(labs, self.neutrophil_concepts, "itemid",
                           self.dictionary_bytes("d_labitems"))

    def low_neutrophil_results(self, extra: tuple[str, ...] = ("labevent_id",)) -> DataFrame:
        """Neutrophil counts below the threshold, with their calendar date."""
        labs = self.neutrophil_results(extra)
        return (labs.filter(F.col("valuenum") < F.lit(self.params.low_neutrophil_below))
                .select(*extra, "subject_id", calendar_date("charttime").alias("test_date"),
                        "charttime", F.col("valuenum").alias("anc_value")))

    def neutrophil_window_from(self, low_days: DataFrame) -> DataFrame:
        """(K, anc_date) for low-count dates of the same patient within the day window.

        low_days holds (subject_id, test_date); it is reduced to distinct days first."""
        days = self.params.neutropenia_window_days
        early = self.early_onset_index.select(*K)
        dates = low_days.select("subject_id", F.col("test_date").alias("anc_date")).distinct()
        return calendar_window_join(early, dates, ["subject_id"], "sab_time", "anc_date",
                                    days, days).select(*K, "anc_date")

    @cached_property
    def neutrophil_window(self) -> DataFrame:
        return self.neutrophil_window_from(self.low_neutrophil_results(()))

    def neutropenia_from(self, window: DataFrame) -> DataFrame:
        # Rows are distinct per (K, anc_date), so a row count is the distinct-day count.
        return (window.groupBy(*K).agg(F.count(F.lit(1)).alias("low_anc_days"))
                .filter(F.col("low_anc_days") >= F.lit(self.params.neutropenia_min_days)))

    @cached_property
    def criterion_neutropenia(self) -> DataFrame:
        return self.neutropenia_from(self.neutrophil_window)

    # -- classification ----------------------------------------------------------------

    @cached_property
    def evidence(self) -> DataFrame:
        """One row per early K meeting any criterion: has_device, the earliest surgery
        and invasive times, and low_anc_days. One aggregation over the four criteria."""
        ts, lng, bl = T.TimestampNTZType(), T.LongType(), T.BooleanType()

        def part(df, device=None, surgery=None, invasive=None, anc=None):
            return df.select(
                *K,
                (device if device is not None else F.lit(None)).cast(bl).alias("has_device"),
                (surgery if surgery is not None else F.lit(None)).cast(ts).alias("surgery_min"),
                (invasive if invasive is not None else F.lit(None)).cast(ts).alias("invasive_min"),
                (anc if anc is not None else F.lit(None)).cast(lng).alias("low_anc_days"),
            )

        parts = (part(self.criterion_device, device=F.lit(True))
                 .unionByName(part(self.criterion_surgery, surgery=F.col("estimated_surgery_time")))
                 .unionByName(part(self.criterion_invasive, invasive=F.col("starttime")))
                 .unionByName(part(self.criterion_neutropenia, anc=F.col("low_anc_days"))))
        return self._reused(parts.groupBy(*K).agg(
            F.coalesce(F.bool_or("has_device"), F.lit(False)).alias("has_device"),
            F.min("surgery_min").alias("surgery_min"),
            F.min("invasive_min").alias("invasive_min"),
            F.max("low_anc_days").alias("low_anc_days"),
        ))

    @cached_property
    def early_with_criteria(self) -> DataFrame:
        return self.evidence.select(*K)

    @cached_property
    def hospital_acquired(self) -> DataFrame:
        return (self.late_onset_index.select(*K)
                .unionByName(self.early_with_criteria).distinct())

    @cached_property
    def community_acquired(self) -> DataFrame:
        return (self.early_onset_index.join(self.early_with_criteria, K, "left_anti")
                .select(*K, "admittime"))

    @cached_property
    def acquisition_labels(self) -> DataFrame:
        """Every index event labelled HA or CA; one label per key."""
        late = self.late_onset_index.select(*K, F.lit(HOSPITAL).alias("sab_type"))
        marked = self.early_with_criteria.withColumn("_met", F.lit(True))
        early = (self.early_onset_index.select(*K).join(marked, K, "left")
                 .select(*K, F.when(F.col("_met"), F.lit(HOSPITAL))
                         .otherwise(F.lit(COMMUNITY)).alias("sab_type")))
        return late.unionByName(early)

    # -- sustained hypotension ---------------------------------------------------------

    @cached_property
    def systolic_concepts(self) -> DataFrame:
        return keyword_concepts(self.tables.table("d_items", ["itemid", "label"]), "itemid",
                                "label", all_of=self.params.systolic_label_words)

    def systolic_readings_below(self, threshold: float) -> DataFrame:
        charts = self.tables.table(
            "chartevents", ["subject_id", "hadm_id", "itemid", "charttime", "valuenum"])
        charts = restrict_to(charts, self.systolic_concepts, "itemid", self.dictionary_bytes("d_items"))
        return (charts.filter(F.col("valuenum").isNotNull())
                .select("subject_id", "hadm_id", "charttime",
                        F.col("valuenum").alias("sbp_value"),
                        (F.col("valuenum") < F.lit(threshold)).alias("is_low")))

    @cached_property
    def systolic_readings(self) -> DataFrame:
        return self.systolic_readings_below(self.params.low_systolic_below)

    def recovery_from(self, readings: DataFrame) -> DataFrame:
        return time_to_recovery(readings, ADMISSION, "charttime", "is_low",
                                bucket_hours=self.params.time_bucket_hours)

    @cached_property
    def time_to_recovery(self) -> DataFrame:
        return self.recovery_from(self.systolic_readings)

    @cached_property
    def sustained_hypotension(self) -> DataFrame:
        return self.sustained(self.time_to_recovery)

    def sustained(self, recovery: DataFrame) -> DataFrame:
        return recovery.filter(F.col("duration_min") >= F.lit(self.params.min_hypotension_min))

    def in_hypotension(self, index_keys: DataFrame, spells: DataFrame | None = None) -> DataFrame:
        """Index keys inside a sustained spell and within their stay, one row per spell.

        spells holds (subject_id, hadm_id, low_time, recovery_time, duration_min); by
        default each sustained low reading time starts its own spell."""
        stays = self.tables.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"])
        keys = index_keys.select(*K)
        # A semi-join only filters, so a repeated admissions row never repeats an event.
        within = ((keys["subject_id"] == stays["subject_id"]) & (keys["hadm_id"] == stays["hadm_id"])
                  & keys["sab_time"].between(stays["admittime"], stays["dischtime"]))
        in_stay = keys.join(stays, within, "left_semi")
        if spells is None:  # recovery is worked out for the admissions of these events alone
            readings = self.systolic_readings.join(in_stay.select(*ADMISSION).distinct(), ADMISSION, "left_semi")
            # Kept, since recovery reads them in two branches, and Spark would scan all charts for each.
            spells = self.sustained(self.recovery_from(self._reused(readings)))
        inside = (F.col("sab_time").between(F.col("low_time"), F.col("recovery_time"))
                  & (minute_boundaries("sab_time", "recovery_time")
                     >= F.lit(self.params.min_remaining_min)))
        # Index keys are at most two per admission; the adaptive planner splits a busy
        # admission's spells across tasks.
        return (in_stay.join(spells, ADMISSION, "inner").filter(inside)
                .select(*K, "low_time", "recovery_time", "duration_min"))

    @cached_property
    def hypotension_at_index(self) -> DataFrame:
        return self.in_hypotension(self.hospital_acquired)

    # -- evidence and result -----------------------------------------------------------

    @cached_property
    def diagnosis_code_match(self) -> DataFrame:
        dx = self.tables.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"])
        return (dx.filter(code_list_predicate("icd_code", "icd_version", self.params.diagnosis_codes))
                .select(*ADMISSION).distinct())

    @cached_property
    def earliest_evidence(self) -> DataFrame:
        return (self.evidence
                .filter(F.col("surgery_min").isNotNull() | F.col("invasive_min").isNotNull())
                .select(*K, F.col("surgery_min").alias("estimated_surgery_min_time"),
                        F.col("invasive_min").alias("invasive_starttime")))

    @cached_property
    def index_event_evidence(self) -> DataFrame:
        """One wide row per early index event with each criterion."""
        ev = self.early_onset_index.select(*K).join(self.evidence, K, "left")
        has_surgery = F.col("surgery_min").isNotNull()
        has_invasive = F.col("invasive_min").isNotNull()
        has_device = F.coalesce(F.col("has_device"), F.lit(False))
        return ev.select(
            *K,
            has_device.alias("has_device"),
            has_surgery.alias("has_surgery"),
            has_invasive.alias("has_invasive"),
            F.col("low_anc_days").cast("long").alias("low_anc_days"),
            (has_device | has_surgery | has_invasive | F.col("low_anc_days").isNotNull())
            .alias("any_criterion"),
        )

    @cached_property
    def hospital_cohort_enriched(self) -> DataFrame:
        """HA index events in sustained hypotension with evidence and the code flag."""
        return self.enriched_from(self.hypotension_at_index)

    def enriched_from(self, at_index: DataFrame) -> DataFrame:
        """Cohort rows of HA events paired with their spells (the output of
        in_hypotension): evidence, code flag and label in the twelve-column shape."""
        coded = self.diagnosis_code_match.withColumn("_coded", F.lit(True))
        rows = (at_index
                .join(self.evidence, K, "left")
                .join(coded, ADMISSION, "left")
                .select(
                    *K,
                    F.col("low_time").alias("hypotension_starts"),
                    F.col("recovery_time").alias("hypotension_recover"),
                    F.col("duration_min").alias("hypotension_duration_min"),
                    F.when(F.col("has_device"), F.lit("Yes")).otherwise(F.lit("No"))
                    .alias("presence_of_device"),
                    F.col("surgery_min").alias("estimated_surgery_min_time"),
                    F.col("invasive_min").alias("invasive_happened_min_time"),
                    "low_anc_days",
                    F.coalesce(F.col("_coded"), F.lit(False)).alias("has_relevant_icd"),
                    F.lit(HOSPITAL).alias("sab_type"),
                ))
        return pad_to_schema(rows, COHORT_SCHEMA)

    @cached_property
    def community_rows(self) -> DataFrame:
        """CA index events in the cohort's twelve-column shape."""
        return pad_to_schema(self.community_acquired, COHORT_SCHEMA, COMMUNITY_ROW)

    @cached_property
    def infection_cohort(self) -> DataFrame:
        """The flagship cohort: enriched HA rows plus every CA index event."""
        return self.hospital_cohort_enriched.unionByName(self.community_rows)
