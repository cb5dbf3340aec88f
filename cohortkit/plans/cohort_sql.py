"""Reference SQL (DuckDB dialect) for the cohort stages, used to test the Spark plans.

The statements read the raw tables as views under their own names. They are written in
a different shape from the DataFrame code (correlated EXISTS, NOT EXISTS for "first",
a theta join with MIN for recovery) so the two are unlikely to share a mistake.
DuckDB's date_diff counts unit boundaries, the convention the cohort uses.
"""

from __future__ import annotations

COHORT_CTES = """
pos AS (
    SELECT microevent_id, subject_id, hadm_id, charttime AS sab_time
    FROM microbiologyevents
    WHERE contains(lower(spec_type_desc), 'blood')
      AND contains(lower(org_name), 'staph')
      AND contains(lower(org_name), 'aureus')
),
timed AS (
    SELECT p.subject_id, p.hadm_id, p.sab_time, a.admittime,
           date_diff('minute', a.admittime, p.sab_time) AS onset_min
    FROM pos p JOIN admissions a ON a.hadm_id = p.hadm_id
    WHERE p.sab_time IS NOT NULL
),
late_idx AS (
    SELECT DISTINCT t.subject_id, t.hadm_id, t.sab_time, t.admittime
    FROM timed t
    WHERE t.onset_min > 2880
      AND NOT EXISTS (SELECT 1 FROM timed u
                      WHERE u.subject_id = t.subject_id AND u.hadm_id = t.hadm_id
                        AND u.onset_min > 2880 AND u.sab_time < t.sab_time)
),
early_idx AS (
    SELECT DISTINCT t.subject_id, t.hadm_id, t.sab_time, t.admittime
    FROM timed t
    WHERE t.onset_min <= 2880
      AND NOT EXISTS (SELECT 1 FROM timed u
                      WHERE u.subject_id = t.subject_id AND u.hadm_id = t.hadm_id
                        AND u.onset_min <= 2880 AND u.sab_time < t.sab_time)
),
dev_items AS (
    SELECT DISTINCT i.itemid FROM d_items i
    WHERE EXISTS (
        SELECT 1 FROM procedureevents p
        WHERE p.itemid = i.itemid
          AND regexp_matches(lower(p.ordercategoryname),
              'intravascular|dialysis|vascular|cerebrospinal|shunt|urinary|catheter|line'))
),
dev_rows AS (
    SELECT orderid, subject_id, hadm_id, itemid, starttime, endtime
    FROM procedureevents WHERE itemid IN (SELECT itemid FROM dev_items)
),
crit_device AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, e.sab_time, d.itemid,
           d.starttime AS device_start, d.endtime AS device_end
    FROM early_idx e JOIN dev_rows d
      ON d.subject_id = e.subject_id AND d.hadm_id = e.hadm_id
     AND d.starttime <= e.sab_time AND e.sab_time <= d.endtime
),
surg AS (
    SELECT pr.subject_id, pr.hadm_id, pr.icd_code, a.admittime,
           a.admittime + INTERVAL 1 DAY AS surgery_time, d.long_title AS procedure_name
    FROM procedures_icd pr
    JOIN d_icd_procedures d ON d.icd_code = pr.icd_code
    JOIN admissions a ON a.hadm_id = pr.hadm_id
    WHERE regexp_matches(lower(d.long_title), 'surgery|procedure|operation')
),
crit_surgery AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, e.sab_time, a.admittime,
           a.admittime + INTERVAL 1 DAY AS estimated_surgery_time, s.procedure_name
    FROM early_idx e
    JOIN admissions a ON a.hadm_id = e.hadm_id
    JOIN surg s ON s.subject_id = e.subject_id AND s.hadm_id = e.hadm_id
    WHERE e.sab_time >= a.admittime + INTERVAL 1 DAY
      AND e.sab_time <= a.admittime + INTERVAL 30 DAY
),
crit_invasive AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, d.starttime, d.itemid, e.sab_time
    FROM early_idx e JOIN dev_rows d
      ON d.subject_id = e.subject_id AND d.hadm_id = e.hadm_id
    WHERE abs(date_diff('hour', e.sab_time, d.starttime)) <= 48
),
anc_items AS (
    SELECT itemid FROM d_labitems WHERE contains(lower(label), 'absolute neutrophil count')
),
low_anc AS (
    SELECT labevent_id, subject_id, CAST(charttime AS DATE) AS test_date, charttime,
           valuenum AS anc_value
    FROM labevents
    WHERE itemid IN (SELECT itemid FROM anc_items) AND valuenum < 0.5
),
anc_win AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, e.sab_time, l.test_date AS anc_date
    FROM early_idx e JOIN low_anc l ON l.subject_id = e.subject_id
    WHERE l.test_date BETWEEN CAST(e.sab_time AS DATE) - 3 AND CAST(e.sab_time AS DATE) + 3
),
crit_neut AS (
    SELECT subject_id, hadm_id, sab_time, count(DISTINCT anc_date) AS low_anc_days
    FROM anc_win GROUP BY subject_id, hadm_id, sab_time
    HAVING count(DISTINCT anc_date) >= 2
),
early_crit AS (
    SELECT e.subject_id, e.hadm_id, e.sab_time FROM early_idx e
    WHERE EXISTS (SELECT 1 FROM crit_device c WHERE c.subject_id = e.subject_id
                    AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
       OR EXISTS (SELECT 1 FROM crit_surgery c WHERE c.subject_id = e.subject_id
                    AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
       OR EXISTS (SELECT 1 FROM crit_invasive c WHERE c.subject_id = e.subject_id
                    AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
       OR EXISTS (SELECT 1 FROM crit_neut c WHERE c.subject_id = e.subject_id
                    AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
),
ha AS (
    SELECT subject_id, hadm_id, sab_time FROM late_idx
    UNION
    SELECT subject_id, hadm_id, sab_time FROM early_crit
),
ca AS (
    SELECT e.subject_id, e.hadm_id, e.sab_time, e.admittime FROM early_idx e
    WHERE NOT EXISTS (SELECT 1 FROM early_crit c WHERE c.subject_id = e.subject_id
                        AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
),
labels AS (
    SELECT subject_id, hadm_id, sab_time, 'Hospital-Acquired' AS sab_type FROM late_idx
    UNION ALL
    SELECT e.subject_id, e.hadm_id, e.sab_time,
           CASE WHEN EXISTS (SELECT 1 FROM early_crit c WHERE c.subject_id = e.subject_id
                               AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time)
                THEN 'Hospital-Acquired' ELSE 'Community-Acquired' END
    FROM early_idx e
),
sbp_items AS (
    SELECT itemid FROM d_items
    WHERE contains(lower(label), 'systolic') AND contains(lower(label), 'blood pressure')
),
sbp AS (
    SELECT subject_id, hadm_id, charttime, valuenum AS sbp_value, valuenum < 100 AS is_low
    FROM chartevents
    WHERE itemid IN (SELECT itemid FROM sbp_items) AND valuenum IS NOT NULL
),
ttr AS (
    SELECT l.subject_id, l.hadm_id, l.charttime AS low_time, min(n.charttime) AS recovery_time,
           date_diff('minute', l.charttime, min(n.charttime)) AS duration_min
    FROM (SELECT DISTINCT subject_id, hadm_id, charttime FROM sbp WHERE is_low) l
    JOIN sbp n ON n.subject_id = l.subject_id AND n.hadm_id = l.hadm_id
              AND NOT n.is_low AND n.charttime > l.charttime
    GROUP BY l.subject_id, l.hadm_id, l.charttime
),
sustained AS (
    SELECT * FROM ttr WHERE duration_min >= 60
),
hyp_idx AS (
    SELECT DISTINCT h.subject_id, h.hadm_id, h.sab_time, s.low_time, s.recovery_time,
           s.duration_min
    FROM ha h
    JOIN sustained s ON s.subject_id = h.subject_id AND s.hadm_id = h.hadm_id
    JOIN admissions a ON a.subject_id = h.subject_id AND a.hadm_id = h.hadm_id
    WHERE h.sab_time BETWEEN s.low_time AND s.recovery_time
      AND date_diff('minute', h.sab_time, s.recovery_time) >= 60
      AND h.sab_time BETWEEN a.admittime AND a.dischtime
),
dx AS (
    SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
    WHERE icd_version = 10 AND icd_code IN ('A410', 'B956', 'P362', 'R788')
),
evidence AS (
    SELECT e.subject_id, e.hadm_id, e.sab_time,
           EXISTS (SELECT 1 FROM crit_device c WHERE c.subject_id = e.subject_id
                     AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time) AS has_device,
           (SELECT min(c.estimated_surgery_time) FROM crit_surgery c
             WHERE c.subject_id = e.subject_id AND c.hadm_id = e.hadm_id
               AND c.sab_time = e.sab_time) AS surgery_min,
           (SELECT min(c.starttime) FROM crit_invasive c
             WHERE c.subject_id = e.subject_id AND c.hadm_id = e.hadm_id
               AND c.sab_time = e.sab_time) AS invasive_min,
           (SELECT c.low_anc_days FROM crit_neut c
             WHERE c.subject_id = e.subject_id AND c.hadm_id = e.hadm_id
               AND c.sab_time = e.sab_time) AS low_anc_days
    FROM (SELECT subject_id, hadm_id, sab_time FROM early_idx
          UNION SELECT subject_id, hadm_id, sab_time FROM late_idx) e
),
enriched AS (
    SELECT h.subject_id, h.hadm_id, h.sab_time,
           h.low_time AS hypotension_starts, h.recovery_time AS hypotension_recover,
           h.duration_min AS hypotension_duration_min,
           CASE WHEN v.has_device THEN 'Yes' ELSE 'No' END AS presence_of_device,
           v.surgery_min AS estimated_surgery_min_time,
           v.invasive_min AS invasive_happened_min_time,
           v.low_anc_days,
           EXISTS (SELECT 1 FROM dx WHERE dx.subject_id = h.subject_id
                     AND dx.hadm_id = h.hadm_id) AS has_relevant_icd,
           'Hospital-Acquired' AS sab_type
    FROM hyp_idx h
    JOIN evidence v ON v.subject_id = h.subject_id AND v.hadm_id = h.hadm_id
                   AND v.sab_time = h.sab_time
),
ca_rows AS (
    SELECT subject_id, hadm_id, sab_time,
           CAST(NULL AS TIMESTAMP) AS hypotension_starts,
           CAST(NULL AS TIMESTAMP) AS hypotension_recover,
           CAST(NULL AS BIGINT) AS hypotension_duration_min,
           'No' AS presence_of_device,
           CAST(NULL AS TIMESTAMP) AS estimated_surgery_min_time,
           CAST(NULL AS TIMESTAMP) AS invasive_happened_min_time,
           CAST(NULL AS BIGINT) AS low_anc_days,
           false AS has_relevant_icd,
           'Community-Acquired' AS sab_type
    FROM ca
),
cohort AS (
    SELECT * FROM enriched UNION ALL SELECT * FROM ca_rows
)
"""


def _over_cohort(select: str) -> str:
    return f"WITH {COHORT_CTES.strip()}\n{select.strip()}\n"


POSITIVE_CULTURES = _over_cohort("SELECT * FROM pos")
LATE_ONSET_INDEX = _over_cohort("SELECT * FROM late_idx")
EARLY_ONSET_INDEX = _over_cohort("SELECT * FROM early_idx")
DEVICE_CONCEPTS = _over_cohort("SELECT * FROM dev_items")
DEVICE_INTERVALS = _over_cohort("SELECT * FROM dev_rows")
CRITERION_DEVICE = _over_cohort("SELECT * FROM crit_device")
SURGICAL_PROCEDURES = _over_cohort("SELECT * FROM surg")
CRITERION_SURGERY = _over_cohort("SELECT * FROM crit_surgery")
CRITERION_INVASIVE = _over_cohort("SELECT * FROM crit_invasive")
NEUTROPHIL_CONCEPTS = _over_cohort("SELECT * FROM anc_items")
LOW_NEUTROPHIL_RESULTS = _over_cohort("SELECT * FROM low_anc")
NEUTROPHIL_WINDOW = _over_cohort("SELECT * FROM anc_win")
CRITERION_NEUTROPENIA = _over_cohort("SELECT * FROM crit_neut")
EARLY_WITH_CRITERIA = _over_cohort("SELECT * FROM early_crit")
HOSPITAL_ACQUIRED = _over_cohort("SELECT * FROM ha")
COMMUNITY_ACQUIRED = _over_cohort("SELECT * FROM ca")
ACQUISITION_LABELS = _over_cohort("SELECT * FROM labels")
SYSTOLIC_CONCEPTS = _over_cohort("SELECT * FROM sbp_items")
SYSTOLIC_READINGS = _over_cohort("SELECT * FROM sbp")
TIME_TO_RECOVERY = _over_cohort("SELECT * FROM ttr")
SUSTAINED_HYPOTENSION = _over_cohort("SELECT * FROM sustained")
HYPOTENSION_AT_INDEX = _over_cohort("SELECT * FROM hyp_idx")
DIAGNOSIS_CODE_MATCH = _over_cohort("SELECT * FROM dx")
EARLIEST_EVIDENCE = _over_cohort("""
SELECT subject_id, hadm_id, sab_time, surgery_min AS estimated_surgery_min_time,
       invasive_min AS invasive_starttime
FROM evidence WHERE surgery_min IS NOT NULL OR invasive_min IS NOT NULL
""")
INDEX_EVENT_EVIDENCE = _over_cohort("""
SELECT e.subject_id, e.hadm_id, e.sab_time, v.has_device,
       v.surgery_min IS NOT NULL AS has_surgery, v.invasive_min IS NOT NULL AS has_invasive,
       v.low_anc_days,
       v.has_device OR v.surgery_min IS NOT NULL OR v.invasive_min IS NOT NULL
           OR v.low_anc_days IS NOT NULL AS any_criterion
FROM early_idx e JOIN evidence v
  ON v.subject_id = e.subject_id AND v.hadm_id = e.hadm_id AND v.sab_time = e.sab_time
""")
HOSPITAL_COHORT_ENRICHED = _over_cohort("SELECT * FROM enriched")
LITERAL_PADDING = _over_cohort("SELECT * FROM ca_rows")
INFECTION_COHORT = _over_cohort("SELECT * FROM cohort")
