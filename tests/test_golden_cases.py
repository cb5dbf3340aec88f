"""The flagship cohort on 26 small hand-built admissions, each probing one edge of the
rule; expected rows are worked out by hand. All rows are made up for the test.

Case n has subject_id n and admission 100 + n; times are day and clock time in January
2150; each stay runs from day 10 00:00 to day 20 00:00 unless moved.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.plans.infection import SabCohort
from cohortkit.sources.schemas import declared_struct
from cohortkit.sources.tables import ClinicalTables

BLOOD, STAPH = "BLOOD CULTURE", "STAPH AUREUS COAG +"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    day, clock = text.split(" ")
    parts = [int(x) for x in clock.split(":")] + [0]
    return dt.datetime(2150, 1, int(day), parts[0], parts[1], parts[2])


class Case:
    def __init__(self):
        self.rows = {name: [] for name in (
            "admissions", "microbiologyevents", "procedureevents", "d_items", "procedures_icd",
            "d_icd_procedures", "labevents", "d_labitems", "chartevents", "diagnoses_icd")}
        self.expected = []

    def stay(self, n, admit="10 00:00", disch="20 00:00"):
        self.rows["admissions"].append((n, 100 + n, ts(admit), ts(disch)))

    def cx(self, n, t, kind=None):
        spec = "URINE" if kind == "urine" else BLOOD
        org = {"epi": "STAPHYLOCOCCUS EPIDERMIDIS", "noorg": None}.get(kind, STAPH)
        hadm = None if kind == "noadm" else 100 + n
        self.rows["microbiologyevents"].append((n, hadm, ts(t), spec, org))

    def bp(self, n, t, v):
        self.rows["chartevents"].append((n, 100 + n, 200, t if isinstance(t, dt.datetime) else ts(t), v))

    def dip(self, n, t):
        self.bp(n, ts(t) - dt.timedelta(minutes=30), 90.0)
        self.bp(n, ts(t) + dt.timedelta(minutes=90), 110.0)

    def proc(self, n, item, start, end, category):
        self.rows["procedureevents"].append((n, 100 + n, item, ts(start), ts(end), category))

    def lab(self, n, item, t, v):
        self.rows["labevents"].append((n, None, item, ts(t), v, "K/uL", None))

    def px(self, n, code, version):
        self.rows["procedures_icd"].append((n, 100 + n, code, version))

    def dx(self, n, code, version):
        self.rows["diagnoses_icd"].append((n, 100 + n, code, version))

    def ha(self, n, t, minutes, device="No", surgery=None, invasive=None, days=None, icd=False):
        sab = ts(t)
        recover = sab + dt.timedelta(minutes=90)
        self.expected.append((n, 100 + n, sab, recover - dt.timedelta(minutes=minutes), recover,
                              minutes, device, ts(surgery), ts(invasive), days, icd,
                              "Hospital-Acquired"))

    def ha_at(self, n, t, start, recover, minutes):
        self.expected.append((n, 100 + n, ts(t), ts(start), ts(recover), minutes, "No", None,
                              None, None, False, "Hospital-Acquired"))

    def ca(self, n, t):
        self.expected.append((n, 100 + n, ts(t), None, None, None, "No", None, None, None,
                              False, "Community-Acquired"))


def build() -> Case:
    c = Case()
    c.rows["d_items"] = [
        (100, "Arterial Line"), (101, "Dialysis Catheter"), (102, "Chest X-Ray"),
        (103, "Ventilation"), (200, "Arterial Blood Pressure systolic"),
        (201, "Non Invasive Blood Pressure systolic"), (202, "Arterial Blood Pressure diastolic")]
    c.rows["d_labitems"] = [(300, "Absolute Neutrophil Count"), (301, "Hemoglobin")]
    c.rows["d_icd_procedures"] = [
        ("P0", 10, "Cardiac surgery"), ("P1", 10, "Bypass procedure"),
        ("P2", 9, "Other operation on vessels"), ("P3", 10, "Ultrasound of heart"),
        ("P4", 9, "Transfusion")]
    for n in range(1, 27):
        if n != 13:
            c.stay(n)
    # 1: plain late onset
    c.cx(1, "13 12:00"); c.dip(1, "13 12:00"); c.ha(1, "13 12:00", 120)
    # 2: repeated cultures collapse; criteria are not computed for late events
    c.cx(2, "13 12:00"); c.cx(2, "13 12:00"); c.cx(2, "14 12:00"); c.dip(2, "13 12:00")
    c.proc(2, 101, "12 00:00", "15 00:00", "Dialysis"); c.dx(2, "A410", 10)
    c.ha(2, "13 12:00", 120, icd=True)
    # 3: community rows never carry the code flag
    c.cx(3, "10 12:00"); c.dx(3, "A410", 10); c.ca(3, "10 12:00")
    # 4: closed interval end; two devices give one row
    c.cx(4, "10 12:00"); c.dip(4, "10 12:00")
    c.proc(4, 100, "10 02:00", "10 12:00", "Invasive Lines")
    c.proc(4, 100, "10 05:00", "10 12:00", "Invasive Lines")
    c.ha(4, "10 12:00", 120, device="Yes", invasive="10 02:00")
    # 5: a procedure 48 hour boundaries after the culture counts
    c.cx(5, "10 12:00"); c.dip(5, "10 12:00")
    c.proc(5, 100, "12 12:59", "12 14:00", "Invasive Lines")
    c.ha(5, "10 12:00", 120, invasive="12 12:59")
    # 6: 49 hour boundaries do not
    c.cx(6, "10 12:50"); c.dip(6, "10 12:50")
    c.proc(6, 100, "12 13:10", "12 14:00", "Invasive Lines"); c.ca(6, "10 12:50")
    # 7: surgery window starts at admission + 1 day
    c.cx(7, "11 00:00"); c.dip(7, "11 00:00"); c.px(7, "P0", 10)
    c.ha(7, "11 00:00", 120, surgery="11 00:00")
    # 8: one minute too soon for the surgery window
    c.cx(8, "10 23:59"); c.px(8, "P0", 10); c.ca(8, "10 23:59")
    # 9: neutropenia on both calendar edges, results matched by patient only
    c.cx(9, "10 12:00"); c.dip(9, "10 12:00")
    c.lab(9, 300, "07 00:00", 0.4); c.lab(9, 300, "13 23:59", 0.1)
    c.ha(9, "10 12:00", 120, days=2)
    # 10: only one low day inside the window
    c.cx(10, "10 12:00")
    for t, v in [("10 01:00", 0.1), ("10 20:00", 0.2), ("11 08:00", 0.5), ("12 08:00", None),
                 ("14 00:00", 0.1)]:
        c.lab(10, 300, t, v)
    c.ca(10, "10 12:00")
    # 11: an admission with both an early and a late index event
    c.cx(11, "10 12:00"); c.cx(11, "13 12:00"); c.dip(11, "13 12:00")
    c.ca(11, "10 12:00"); c.ha(11, "13 12:00", 120)
    # 12: exactly 48 hours is early
    c.cx(12, "12 00:00"); c.ca(12, "12 00:00")
    # 13: seconds in the admission time; 2881 minute boundaries is late
    c.stay(13, admit="10 00:00:30")
    c.cx(13, "12 00:01:10"); c.dip(13, "12 00:01:10"); c.ha(13, "12 00:01:10", 120)
    # 14: low readings are not merged; exactly 60 minutes left passes; 100 is normal
    c.cx(14, "13 12:00")
    for t, v in [("13 11:00", 90.0), ("13 11:30", 85.0), ("13 12:30", 99.0), ("13 13:00", 100.0)]:
        c.bp(14, t, v)
    c.ha_at(14, "13 12:00", "13 11:00", "13 13:00", 120)
    c.ha_at(14, "13 12:00", "13 11:30", "13 13:00", 90)
    # 15: never recovers
    c.cx(15, "13 12:00"); c.bp(15, "13 11:00", 80.0); c.bp(15, "13 15:00", 70.0)
    # 16: 59 minutes left after the culture
    c.cx(16, "13 12:00"); c.bp(16, "13 09:00", 90.0); c.bp(16, "13 12:59", 110.0)
    # 17: culture after discharge
    c.cx(17, "21 12:00"); c.dip(17, "21 12:00")
    # 18: community events before admission stay
    c.cx(18, "09 22:00"); c.ca(18, "09 22:00")
    # 19: hospital events before admission drop
    c.cx(19, "09 22:00"); c.dip(19, "09 22:00")
    c.proc(19, 100, "10 01:00", "10 05:00", "Invasive Lines")
    # 20: device status belongs to the item (101 is a device through case 2)
    c.cx(20, "10 12:00"); c.dip(20, "10 12:00")
    c.proc(20, 101, "10 12:00", "10 18:00", "Procedures")
    c.ha(20, "10 12:00", 120, device="Yes", invasive="10 12:00")
    # 21: codes match exactly, version included
    c.cx(21, "13 12:00"); c.dip(21, "13 12:00"); c.dx(21, "A4101", 10); c.dx(21, "A410", 9)
    c.ha(21, "13 12:00", 120)
    # 22: cultures that are not positive, or cannot be placed
    for kind in ("urine", "epi", "noorg", "noadm"):
        c.cx(22, "10 12:00", kind)
    c.cx(22, None)
    # 23: ties at one instant and a NULL reading
    c.cx(23, "13 12:00")
    for t, v in [("13 11:30", 90.0), ("13 11:30", 95.0), ("13 11:30", 110.0), ("13 12:10", None),
                 ("13 13:30", 110.0)]:
        c.bp(23, t, v)
    c.ha_at(23, "13 12:00", "13 11:30", "13 13:30", 120)
    # 24: procedure dictionary joined on code without version
    c.cx(24, "11 12:00"); c.dip(24, "11 12:00"); c.px(24, "P1", 9)
    c.ha(24, "11 12:00", 120, surgery="11 00:00")
    # 25: nothing matches a concept
    c.cx(25, "11 12:00")
    c.proc(25, 102, "11 00:00", "12 00:00", "Procedures")
    c.proc(25, 999, "11 00:00", "12 00:00", "Invasive Lines")
    c.px(25, "P3", 10); c.lab(25, 301, "10 08:00", 0.1); c.lab(25, 301, "11 08:00", 0.1)
    c.ca(25, "11 12:00")
    # 26: an open interval is no device, but the start still counts as invasive
    c.cx(26, "10 12:00"); c.dip(26, "10 12:00")
    c.proc(26, 100, "10 02:00", None, "Invasive Lines")
    c.ha(26, "10 12:00", 120, invasive="10 02:00")
    return c


@pytest.fixture(scope="module")
def golden(spark):
    case = build()
    frames = {name: spark.createDataFrame(rows, declared_struct(name))
              for name, rows in case.rows.items()}
    return case, SabCohort(ClinicalTables(spark, frames=frames))


def test_flagship_rows(golden):
    case, cohort = golden
    got = sorted(map(tuple, cohort.infection_cohort.collect()), key=repr)
    assert got == sorted(case.expected, key=repr)


def test_duplicated_and_reordered_input_changes_nothing(spark, golden):
    case, cohort = golden
    frames = {name: spark.createDataFrame(list(reversed(rows)) + rows, declared_struct(name))
              for name, rows in case.rows.items()}
    again = SabCohort(ClinicalTables(spark, frames=frames)).infection_cohort
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(case.expected, key=repr)


def test_labels_partition_index_events(golden):
    _, cohort = golden
    labels = cohort.acquisition_labels
    keys = ["subject_id", "hadm_id", "sab_time"]
    assert labels.count() == labels.select(*keys).distinct().count()
    assert labels.count() == cohort.late_onset_index.count() + cohort.early_onset_index.count()
