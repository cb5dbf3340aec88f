"""Named jobs. Each takes (spark, input_dir), where input_dir holds the ten clinical
tables as <name>.parquet, and returns a lazy DataFrame; nothing runs until an action.

Write a result with `write_table(df, path)` or `df.write.saveAsTable(name)`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import audit, corrections, followup, outcomes, reports, scoring, surveillance, table_queries
from cohortkit.plans.infection import SabCohort
from cohortkit.session import new_run_dir
from cohortkit.sources.tables import ClinicalTables


def open_cohort(spark: SparkSession, input_dir: str) -> SabCohort:
    """The bacteraemia phenotype over the tables in input_dir, default parameters."""
    return SabCohort(ClinicalTables(spark, input_dir))


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a result as a Parquet table at a new path (never replaces existing data)."""
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("errorifexists").parquet(path)


def positive_cultures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every culture row of a blood specimen growing Staphylococcus aureus."""
    cohort = open_cohort(spark, input_dir)
    return cohort.positive_cultures()

def late_onset_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """First positive culture taken more than 48 hours after admission, per admission."""
    cohort = open_cohort(spark, input_dir)
    return cohort.late_onset_index

def early_onset_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """First positive culture taken at most 48 hours after admission, per admission."""
    cohort = open_cohort(spark, input_dir)
    return cohort.early_onset_index

def device_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Procedure items that count as indwelling devices by their recorded order categories."""
    cohort = open_cohort(spark, input_dir)
    return cohort.device_concepts

def device_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every procedure row of a device item, as a time interval."""
    cohort = open_cohort(spark, input_dir)
    return cohort.device_intervals()

def criterion_device(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events taken while a device of the same admission is in place."""
    cohort = open_cohort(spark, input_dir)
    return cohort.criterion_device

def surgical_procedures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coded surgical procedures with a surgery time imputed one day after admission."""
    cohort = open_cohort(spark, input_dir)
    return cohort.surgical_procedures

def criterion_surgery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events on admissions with a surgical code, 1 to 30 days after admission."""
    cohort = open_cohort(spark, input_dir)
    return cohort.criterion_surgery

def criterion_invasive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events with a device procedure starting within 48 hours either way."""
    cohort = open_cohort(spark, input_dir)
    return cohort.criterion_invasive

def neutrophil_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Laboratory items measuring the absolute neutrophil count."""
    cohort = open_cohort(spark, input_dir)
    return cohort.neutrophil_concepts

def low_neutrophil_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Absolute neutrophil counts below 0.5 with their calendar date."""
    cohort = open_cohort(spark, input_dir)
    return cohort.low_neutrophil_results()

def neutrophil_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Low neutrophil dates within three calendar days of each early index event."""
    cohort = open_cohort(spark, input_dir)
    return cohort.neutrophil_window

def criterion_neutropenia(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events with low counts on two or more distinct days around the culture."""
    cohort = open_cohort(spark, input_dir)
    return cohort.criterion_neutropenia

def early_with_criteria(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events meeting at least one hospital-acquisition criterion."""
    cohort = open_cohort(spark, input_dir)
    return cohort.early_with_criteria

def hospital_acquired(spark: SparkSession, input_dir: str) -> DataFrame:
    """All hospital-acquired index events: late ones and early ones meeting a criterion."""
    cohort = open_cohort(spark, input_dir)
    return cohort.hospital_acquired

def community_acquired(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events meeting no hospital-acquisition criterion."""
    cohort = open_cohort(spark, input_dir)
    return cohort.community_acquired

def acquisition_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every index event labelled hospital- or community-acquired."""
    cohort = open_cohort(spark, input_dir)
    return cohort.acquisition_labels

def systolic_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Chart items recording systolic blood pressure, by label keywords."""
    cohort = open_cohort(spark, input_dir)
    return cohort.systolic_concepts

def systolic_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Systolic readings with a value, marked low below 100."""
    cohort = open_cohort(spark, input_dir)
    return cohort.systolic_readings

def time_to_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next normal systolic reading after each low reading time, and the minutes until it."""
    cohort = open_cohort(spark, input_dir)
    return cohort.time_to_recovery

def sustained_hypotension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Low reading times whose recovery comes at least sixty minutes later."""
    cohort = open_cohort(spark, input_dir)
    return cohort.sustained_hypotension

def hypotension_at_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-acquired index events inside a sustained low-pressure spell within the stay."""
    cohort = open_cohort(spark, input_dir)
    return cohort.hypotension_at_index

def diagnosis_code_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions coded with a listed sepsis or S. aureus diagnosis code."""
    cohort = open_cohort(spark, input_dir)
    return cohort.diagnosis_code_match

def earliest_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Earliest surgery and invasive-procedure evidence per early index event."""
    cohort = open_cohort(spark, input_dir)
    return cohort.earliest_evidence

def index_event_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """One wide row per early index event with each of the four criteria."""
    cohort = open_cohort(spark, input_dir)
    return cohort.index_event_evidence

def hospital_cohort_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-acquired events in sustained hypotension, with evidence and code flag."""
    cohort = open_cohort(spark, input_dir)
    return cohort.hospital_cohort_enriched

def literal_padding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Community-acquired index events in the cohort's twelve-column shape."""
    cohort = open_cohort(spark, input_dir)
    return cohort.community_rows

def infection_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """The flagship cohort: enriched hospital-acquired rows plus every community-acquired event."""
    cohort = open_cohort(spark, input_dir)
    cohort.tables.check()
    return cohort.infection_cohort


def table_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bedside readings by declared columns and types, extra columns ignored."""
    return table_queries.table_scan(open_cohort(spark, input_dir))


def inner_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admission time attached to each culture row by admission id."""
    return table_queries.inner_join(open_cohort(spark, input_dir))


def composite_key_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admission and discharge times attached to lab results by patient and admission."""
    return table_queries.composite_key_join(open_cohort(spark, input_dir))


def multiway_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coded procedures chained to dictionary titles and their admission."""
    return table_queries.multiway_join(open_cohort(spark, input_dir))


def dictionary_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each lab result labelled with its item name and fluid."""
    return table_queries.dictionary_join(open_cohort(spark, input_dir))


def semi_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions with at least one positive S. aureus blood culture."""
    return table_queries.semi_join(open_cohort(spark, input_dir))


def anti_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions without any bedside reading."""
    return table_queries.anti_join(open_cohort(spark, input_dir))


def left_enrich(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every admission with optional culture and diagnosis-code evidence."""
    return table_queries.left_enrich(open_cohort(spark, input_dir))


def interval_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lab draws inside procedure intervals of the same admission."""
    return table_queries.lab_procedure_overlap(open_cohort(spark, input_dir))


def offset_window_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive cultures taken one to thirty days after admission began."""
    return table_queries.offset_window_join(open_cohort(spark, input_dir))


def proximity_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive cultures paired with procedures starting within 48 hours either way."""
    return table_queries.proximity_join(open_cohort(spark, input_dir))


def project_alias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Culture columns renamed into the shape the cohort stages use."""
    return table_queries.project_alias(open_cohort(spark, input_dir))


def case_fold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Specimen and organism text folded to lower case."""
    return table_queries.case_fold(open_cohort(spark, input_dir))


def like_contains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Procedure titles flagged for surgery, procedure or operation substrings."""
    return table_queries.like_contains(open_cohort(spark, input_dir))


def to_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar date of each lab result."""
    return table_queries.to_date(open_cohort(spark, input_dir))


def date_add_sub(spark: SparkSession, input_dir: str) -> DataFrame:
    """Three-day calendar window either side of each culture's date."""
    return table_queries.date_add_sub(open_cohort(spark, input_dir))


def absolute_hour_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Signed and absolute hour boundaries between procedure start and end."""
    return table_queries.absolute_hour_gap(open_cohort(spark, input_dir))


def keywords_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Culture rows whose test name holds every keyword."""
    return table_queries.keywords_all(open_cohort(spark, input_dir))


def keywords_any(spark: SparkSession, input_dir: str) -> DataFrame:
    """Procedure codes whose title holds at least one keyword."""
    return table_queries.keywords_any(open_cohort(spark, input_dir))


def threshold_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lab results strictly below 0.5."""
    return table_queries.threshold_filter(open_cohort(spark, input_dir))


def null_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Culture rows missing the admission link or the exact time."""
    return table_queries.null_test(open_cohort(spark, input_dir))


def between_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions whose admission time falls in the year 2152."""
    return table_queries.between_filter(open_cohort(spark, input_dir))


def case_when(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each admission labelled Yes or No for a stay of at least seven days."""
    return table_queries.case_when(open_cohort(spark, input_dir))


def if_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each admission records a death time."""
    return table_queries.if_flag(open_cohort(spark, input_dir))


def calendar_window_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive cultures paired with neutrophil counts within three calendar days."""
    return table_queries.culture_neutrophil_window(open_cohort(spark, input_dir))


def asof_forward_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next later non-low neutrophil count after each low count time."""
    return table_queries.neutrophil_recovery(open_cohort(spark, input_dir))


def distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bedside readings with exact repeated rows removed."""
    return table_queries.distinct_rows(open_cohort(spark, input_dir))


def group_min(spark: SparkSession, input_dir: str) -> DataFrame:
    """Earliest reading time of each item in each admission."""
    return table_queries.group_min(open_cohort(spark, input_dir))


def count_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct calendar days with a low neutrophil count per patient."""
    return table_queries.count_distinct(open_cohort(spark, input_dir))


def having_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions with three or more distinct positive S. aureus specimens."""
    return table_queries.having_filter(open_cohort(spark, input_dir))


def aggregate_expression(spark: SparkSession, input_dir: str) -> DataFrame:
    """First and last bedside reading per admission and the minutes between."""
    return table_queries.aggregate_expression(open_cohort(spark, input_dir))


def first_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Positive culture rows stamped with the first culture time of their admission."""
    return table_queries.first_value(open_cohort(spark, input_dir))


def union_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patient timeline of positive cultures and low neutrophil counts."""
    return table_queries.union_all(open_cohort(spark, input_dir))


def union_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions seen in bedside readings or timed procedures, each once."""
    return table_queries.union_distinct(open_cohort(spark, input_dir))


def datetime_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Minute and hour boundaries between admission and discharge."""
    return table_queries.datetime_diff(open_cohort(spark, input_dir))


def datetime_add(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admission time shifted by one and by thirty days."""
    return table_queries.datetime_add(open_cohort(spark, input_dir))


def onset_cutoff_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early and late index-event counts for onset cutoffs of 24, 48 and 72 hours."""
    return reports.onset_cutoff_sweep(open_cohort(spark, input_dir))


def hypotension_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sustained low-pressure counts per systolic threshold and minimum duration."""
    return reports.hypotension_threshold_sweep(open_cohort(spark, input_dir))


def icd_code_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of labelled index events whose admission carries a listed diagnosis code."""
    return reports.icd_code_agreement(open_cohort(spark, input_dir))


def cohort_branch_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts at each cohort stage, as a cross-check of a run."""
    return reports.cohort_branch_counts(open_cohort(spark, input_dir))


def duration_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sustained low-pressure durations."""
    return reports.duration_quantiles_approx(open_cohort(spark, input_dir))


def clinical_tables_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the ten tables, write curated copies to a new folder, count rows per table."""
    return reports.clinical_tables_load(open_cohort(spark, input_dir))


def first_positive_culture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: the single first positive culture per admission, labelled early or late."""
    return corrections.first_positive_culture(open_cohort(spark, input_dir))


def merged_hypotension_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: consecutive low readings merged into spells ending at the first normal reading."""
    return corrections.merged_hypotension_episodes(open_cohort(spark, input_dir))


def community_hypotension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: community-acquired index events inside sustained low pressure."""
    return corrections.community_hypotension(open_cohort(spark, input_dir))


def post_discharge_onset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: first positive culture within 48 hours after discharge, per admission."""
    return corrections.post_discharge_onset(open_cohort(spark, input_dir))


def neutropenia_unit_checked(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: neutropenia criterion with counts brought to one unit first."""
    return corrections.neutropenia_unit_checked(open_cohort(spark, input_dir))


def inline_code_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usage of each listed diagnosis code, from an inline code table joined to diagnoses."""
    return table_queries.listed_code_usage(open_cohort(spark, input_dir))


def subquery_reuse(spark: SparkSession, input_dir: str) -> DataFrame:
    """The shared index-event intermediate, labelled by onset branch."""
    return table_queries.index_events(open_cohort(spark, input_dir))


def multiply(spark: SparkSession, input_dir: str) -> DataFrame:
    """Onset hours and minutes of each placed positive culture and the late-onset flag."""
    return table_queries.culture_onset(open_cohort(spark, input_dir))


def culture_recurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index events with a positive culture of the same patient more than 14 days later."""
    return followup.culture_recurrence(open_cohort(spark, input_dir))


def device_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events with merged device episodes and device-days of their admission."""
    return followup.device_exposure(open_cohort(spark, input_dir))


def hypotension_episode_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: the flagship cohort with merged hypotension spells."""
    return corrections.hypotension_episode_cohort(open_cohort(spark, input_dir))


def code_family_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """How well diagnosis codes find infected admissions, as exact codes and as families."""
    return reports.code_family_agreement(open_cohort(spark, input_dir))


def index_event_resistance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labelled index events split by the oxacillin results of their culture."""
    return followup.index_event_resistance(open_cohort(spark, input_dir))


def icd_phenotype_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admissions found by cultures against admissions with a listed diagnosis code."""
    return reports.icd_phenotype_crosstab(open_cohort(spark, input_dir))


def surgery_within_30_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Early index events at most 30 days after dated surgery of the same patient."""
    return corrections.surgery_within_30_days(open_cohort(spark, input_dir))


def stated_definition_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Opt-in: one cohort by the clinical definition as stated, every correction applied."""
    return corrections.stated_definition_cohort(open_cohort(spark, input_dir))


def device_days_before_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Device-days in place before the culture of each early index event."""
    return followup.device_days_before_index(open_cohort(spark, input_dir))


def pre_culture_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summary of all readings in the 24 hours before each index event."""
    return followup.pre_culture_features(open_cohort(spark, input_dir))


def excess_stay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Further days in hospital after hospital-acquired infections, against uninfected stays."""
    return followup.excess_stay(open_cohort(spark, input_dir))


def infection_rate_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital-acquired infections per 10,000 patient-days, by calendar month."""
    return surveillance.infection_rate_monthly(open_cohort(spark, input_dir))


def first_isolates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dates on which a patient's positive culture counts as a new infection, not as a repeat."""
    return surveillance.first_isolates(open_cohort(spark, input_dir))


def antibiogram_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of patients with resistant results, with every subtotal."""
    return surveillance.antibiogram_rollup(open_cohort(spark, input_dir))


def survival_after_infection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Survival in hospital after infection, by the way it was acquired."""
    return outcomes.survival_after_infection(open_cohort(spark, input_dir))


def matched_controls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Comparable uninfected stays for each hospital-acquired infection, none used twice."""
    return outcomes.matched_controls(open_cohort(spark, input_dir))


def care_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infections after which a device was removed, pressure fell and then recovered."""
    return outcomes.care_sequence(open_cohort(spark, input_dir))


def pressure_burden(spark: SparkSession, input_dir: str) -> DataFrame:
    """Time and area of low systolic pressure in each ICU stay."""
    return outcomes.pressure_burden(open_cohort(spark, input_dir))


def hourly_vital_course(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hour-by-hour values of every bedside measurement around each index event."""
    return outcomes.hourly_vital_course(open_cohort(spark, input_dir))


def outbreak_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infected stays that overlap in time and resist the same antibiotics, in clusters."""
    return surveillance.outbreak_clusters(open_cohort(spark, input_dir))


def cohort_baseline_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stay, outcome and severity of hospital- against community-acquired infections."""
    return outcomes.cohort_baseline_table(open_cohort(spark, input_dir))


def broken_records_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Broken links and times by table; the rows go to a new folder under the shared one."""
    return audit.broken_records_audit(ClinicalTables(spark, input_dir), new_run_dir(spark, "quarantine"))


def code_infection_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability, learned from all diagnosis codes, that a stay had a culture-proven infection."""
    return scoring.code_infection_scores(open_cohort(spark, input_dir))
