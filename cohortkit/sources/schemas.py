"""Declared column types of the ten clinical tables.

DECLARED holds the columns the cohort reads; a load fails when one of them is missing or
has another type, and extra columns in the files are ignored. KNOWN adds the further
columns that other jobs may ask for by name, with the types they must have.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()

# The ten tables in the order the cohort lists them.
CLINICAL_TABLES = (
    "admissions", "microbiologyevents", "procedureevents", "d_items", "procedures_icd",
    "d_icd_procedures", "labevents", "d_labitems", "chartevents", "diagnoses_icd",
)

DECLARED: dict[str, dict[str, T.DataType]] = {
    "admissions": {"subject_id": LONG, "hadm_id": LONG, "admittime": TS, "dischtime": TS},
    "microbiologyevents": {
        "subject_id": LONG, "hadm_id": LONG, "charttime": TS, "spec_type_desc": STRING,
        "org_name": STRING,
    },
    "procedureevents": {
        "subject_id": LONG, "hadm_id": LONG, "itemid": LONG, "starttime": TS, "endtime": TS,
        "ordercategoryname": STRING,
    },
    "d_items": {"itemid": LONG, "label": STRING},
    "procedures_icd": {"subject_id": LONG, "hadm_id": LONG, "icd_code": STRING, "icd_version": LONG},
    "d_icd_procedures": {"icd_code": STRING, "icd_version": LONG, "long_title": STRING},
    "labevents": {
        "subject_id": LONG, "hadm_id": LONG, "itemid": LONG, "charttime": TS, "valuenum": DOUBLE,
        "valueuom": STRING, "comments": STRING,
    },
    "d_labitems": {"itemid": LONG, "label": STRING},
    "chartevents": {"subject_id": LONG, "hadm_id": LONG, "itemid": LONG, "charttime": TS, "valuenum": DOUBLE},
    "diagnoses_icd": {"subject_id": LONG, "hadm_id": LONG, "icd_code": STRING, "icd_version": LONG},
}

_EXTRA: dict[str, dict[str, T.DataType]] = {
    "admissions": {"deathtime": TS, "admission_type": STRING, "hospital_expire_flag": INT},
    "microbiologyevents": {
        "microevent_id": LONG, "micro_specimen_id": LONG, "chartdate": TS, "test_name": STRING,
        "isolate_num": LONG, "ab_name": STRING, "interpretation": STRING, "comments": STRING,
    },
    "procedureevents": {
        "stay_id": LONG, "orderid": LONG, "storetime": TS, "value": DOUBLE, "valueuom": STRING,
        "location": STRING, "statusdescription": STRING,
    },
    "d_items": {
        "abbreviation": STRING, "linksto": STRING, "category": STRING, "unitname": STRING,
        "param_type": STRING,
    },
    "procedures_icd": {"seq_num": LONG, "chartdate": TS},
    "d_icd_procedures": {},
    "labevents": {
        "labevent_id": LONG, "specimen_id": LONG, "storetime": TS, "value": STRING, "flag": STRING,
        "priority": STRING,
    },
    "d_labitems": {"fluid": STRING, "category": STRING},
    "chartevents": {"stay_id": LONG, "storetime": TS, "valueuom": STRING},
    "diagnoses_icd": {"seq_num": LONG},
}

KNOWN: dict[str, dict[str, T.DataType]] = {
    name: {**DECLARED[name], **_EXTRA[name]} for name in CLINICAL_TABLES
}


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has another type."""


def declared_struct(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in DECLARED[name].items()])
