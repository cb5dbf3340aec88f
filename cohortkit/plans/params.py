"""Parameters of the bacteraemia phenotype, with the published rule's values as defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Keywords that pick positive cultures: specimen text and organism text.
SPECIMEN_WORDS = ("blood",)
ORGANISM_WORDS = ("staph", "aureus")

# Order-category keywords that make a procedure item an indwelling device.
DEVICE_CATEGORY_WORDS = (
    "intravascular", "dialysis", "vascular", "cerebrospinal", "shunt", "urinary", "catheter", "line",
)

# Procedure-title keywords that mark a coded procedure as surgery.
SURGERY_TITLE_WORDS = ("surgery", "procedure", "operation")

# Laboratory label of the absolute neutrophil count.
NEUTROPHIL_LABEL_WORDS = ("absolute neutrophil count",)

# Chart item labels of systolic blood pressure must contain both words.
SYSTOLIC_LABEL_WORDS = ("systolic", "blood pressure")

# Diagnosis codes (code, ICD version) for sepsis due to S. aureus and related findings.
DIAGNOSIS_CODES = (("A410", 10), ("B956", 10), ("P362", 10), ("R788", 10))


@dataclass(frozen=True)
class PhenotypeParams:
    """Every threshold and word list of the phenotype; defaults follow the published rule."""

    onset_cutoff_min: int = 2880            # later than this is late onset; equal is early
    specimen_words: tuple[str, ...] = SPECIMEN_WORDS
    organism_words: tuple[str, ...] = ORGANISM_WORDS
    device_category_words: tuple[str, ...] = DEVICE_CATEGORY_WORDS
    surgery_title_words: tuple[str, ...] = SURGERY_TITLE_WORDS
    surgery_offset_days: int = 1            # imputed surgery time: admission + 1 day
    surgery_window_days: tuple[int, int] = (1, 30)
    invasive_window_hours: int = 48
    neutrophil_label_words: tuple[str, ...] = NEUTROPHIL_LABEL_WORDS
    low_neutrophil_below: float = 0.5
    neutropenia_window_days: int = 3
    neutropenia_min_days: int = 2
    systolic_label_words: tuple[str, ...] = SYSTOLIC_LABEL_WORDS
    low_systolic_below: float = 100.0
    min_hypotension_min: int = 60
    min_remaining_min: int = 60             # minutes left from the culture to recovery
    diagnosis_codes: tuple[tuple[str, int], ...] = DIAGNOSIS_CODES
    time_bucket_hours: int = 24             # width of the buckets that split a timeline


DEFAULT_PARAMS = PhenotypeParams()
