"""Reference SQL (DuckDB dialect) for the single-operator queries, reports and opt-in
variants, used to test the Spark plans. Views carry the raw tables' names."""

from __future__ import annotations

from cohortkit.plans.cohort_sql import _over_cohort

TABLE_SCAN = "SELECT subject_id, hadm_id, itemid, charttime, valuenum FROM chartevents"

INNER_JOIN = """
SELECT m.microevent_id, m.hadm_id, a.admittime
FROM microbiologyevents m JOIN admissions a ON a.hadm_id = m.hadm_id
"""

COMPOSITE_KEY_JOIN = """
SELECT l.labevent_id, a.admittime, a.dischtime
FROM labevents l JOIN admissions a ON a.subject_id = l.subject_id AND a.hadm_id = l.hadm_id
"""

MULTIWAY_JOIN = """
SELECT p.subject_id, p.hadm_id, p.icd_code, p.icd_version, d.long_title, a.admittime
FROM procedures_icd p
JOIN d_icd_procedures d ON d.icd_code = p.icd_code
JOIN admissions a ON a.hadm_id = p.hadm_id
"""

DICTIONARY_JOIN = """
SELECT l.labevent_id, l.itemid, d.label, d.fluid
FROM labevents l JOIN d_labitems d ON d.itemid = l.itemid
"""

SEMI_JOIN = _over_cohort("""
SELECT a.hadm_id, a.subject_id FROM admissions a
WHERE EXISTS (SELECT 1 FROM pos p WHERE p.hadm_id = a.hadm_id)
""")

ANTI_JOIN = """
SELECT a.hadm_id, a.subject_id FROM admissions a
WHERE NOT EXISTS (SELECT 1 FROM chartevents c WHERE c.hadm_id = a.hadm_id)
"""

LEFT_ENRICH = _over_cohort("""
SELECT a.hadm_id,
       (SELECT min(p.sab_time) FROM pos p WHERE p.hadm_id = a.hadm_id) AS first_positive_time,
       (SELECT count(*) FROM pos p WHERE p.hadm_id = a.hadm_id) AS positive_rows,
       EXISTS (SELECT 1 FROM dx WHERE dx.subject_id = a.subject_id
                 AND dx.hadm_id = a.hadm_id) AS has_relevant_icd
FROM admissions a
""")

INTERVAL_JOIN = """
SELECT l.labevent_id, p.orderid
FROM labevents l JOIN procedureevents p
  ON p.hadm_id = l.hadm_id AND l.charttime BETWEEN p.starttime AND p.endtime
"""

OFFSET_WINDOW_JOIN = _over_cohort("""
SELECT p.microevent_id, p.hadm_id, p.sab_time, a.admittime
FROM pos p JOIN admissions a ON a.hadm_id = p.hadm_id
WHERE p.sab_time BETWEEN a.admittime + INTERVAL 1 DAY AND a.admittime + INTERVAL 30 DAY
""")

PROXIMITY_JOIN = _over_cohort("""
SELECT p.microevent_id, r.orderid, date_diff('hour', p.sab_time, r.starttime) AS hours
FROM pos p JOIN procedureevents r ON r.hadm_id = p.hadm_id
WHERE abs(date_diff('hour', p.sab_time, r.starttime)) <= 48
""")

PROJECT_ALIAS = """
SELECT microevent_id, subject_id, hadm_id, charttime AS sab_time, chartdate AS culture_date,
       spec_type_desc AS specimen, org_name AS organism
FROM microbiologyevents
"""

CASE_FOLD = """
SELECT microevent_id, lower(spec_type_desc) AS specimen_lower, lower(org_name) AS organism_lower
FROM microbiologyevents
"""

LIKE_CONTAINS = """
SELECT icd_code, icd_version,
       lower(long_title) LIKE '%surgery%' AS has_surgery,
       lower(long_title) LIKE '%procedure%' AS has_procedure,
       lower(long_title) LIKE '%operation%' AS has_operation
FROM d_icd_procedures
"""

TO_DATE = "SELECT labevent_id, CAST(charttime AS DATE) AS test_date FROM labevents"

DATE_ADD_SUB = """
SELECT microevent_id, CAST(charttime AS DATE) - 3 AS window_start,
       CAST(charttime AS DATE) + 3 AS window_end
FROM microbiologyevents
"""

ABSOLUTE_HOUR_GAP = """
SELECT orderid, date_diff('hour', starttime, endtime) AS hours,
       abs(date_diff('hour', starttime, endtime)) AS abs_hours
FROM procedureevents
"""

KEYWORDS_ALL = """
SELECT microevent_id, test_name FROM microbiologyevents
WHERE contains(lower(test_name), 'culture') AND contains(lower(test_name), 'blood')
"""

KEYWORDS_ANY = """
SELECT icd_code, icd_version, long_title FROM d_icd_procedures
WHERE regexp_matches(lower(long_title), 'bypass|excision|resection')
"""

THRESHOLD_FILTER = "SELECT labevent_id, itemid, valuenum FROM labevents WHERE valuenum < 0.5"

NULL_TEST = """
SELECT microevent_id, hadm_id IS NULL AS missing_hadm, charttime IS NULL AS missing_time
FROM microbiologyevents WHERE hadm_id IS NULL OR charttime IS NULL
"""

BETWEEN_FILTER = """
SELECT hadm_id, admittime FROM admissions
WHERE admittime >= TIMESTAMP '2152-01-01 00:00:00'
  AND admittime <= TIMESTAMP '2152-12-31 23:59:59.999999'
"""

CASE_WHEN = """
SELECT hadm_id,
       CASE WHEN date_diff('microsecond', admittime, dischtime) >= CAST(7 * 24 * 3600 AS BIGINT) * 1000000
            THEN 'Yes' ELSE 'No' END AS long_stay
FROM admissions
"""

IF_FLAG = "SELECT hadm_id, deathtime IS NOT NULL AS died FROM admissions"

CALENDAR_WINDOW_JOIN = _over_cohort("""
SELECT p.microevent_id, l.labevent_id,
       CAST(CAST(l.charttime AS DATE) - CAST(p.sab_time AS DATE) AS INTEGER) AS day_offset
FROM pos p JOIN labevents l ON l.subject_id = p.subject_id
WHERE l.itemid IN (SELECT itemid FROM anc_items)
  AND p.sab_time IS NOT NULL AND l.charttime IS NOT NULL
  AND abs(CAST(l.charttime AS DATE) - CAST(p.sab_time AS DATE)) <= 3
""")

ASOF_FORWARD_JOIN = _over_cohort("""
SELECT lo.subject_id, lo.charttime AS low_time, min(r.charttime) AS next_time
FROM (SELECT DISTINCT subject_id, charttime FROM labevents
      WHERE itemid IN (SELECT itemid FROM anc_items) AND valuenum < 0.5) lo
JOIN labevents r ON r.subject_id = lo.subject_id AND r.charttime > lo.charttime
WHERE r.itemid IN (SELECT itemid FROM anc_items) AND r.valuenum >= 0.5
GROUP BY lo.subject_id, lo.charttime
""")

DISTINCT_ROWS = """
SELECT DISTINCT subject_id, hadm_id, stay_id, charttime, storetime, itemid, valuenum, valueuom
FROM chartevents
"""

GROUP_MIN = """
SELECT subject_id, hadm_id, itemid, min(charttime) AS first_time
FROM chartevents GROUP BY subject_id, hadm_id, itemid
"""

COUNT_DISTINCT = _over_cohort("""
SELECT subject_id, count(DISTINCT test_date) AS low_days FROM low_anc GROUP BY subject_id
""")

HAVING_FILTER = _over_cohort("""
SELECT m.hadm_id, count(DISTINCT m.micro_specimen_id) AS specimens
FROM microbiologyevents m
WHERE m.hadm_id IS NOT NULL AND m.microevent_id IN (SELECT microevent_id FROM pos)
GROUP BY m.hadm_id
HAVING count(DISTINCT m.micro_specimen_id) >= 3
""")

AGGREGATE_EXPRESSION = """
SELECT subject_id, hadm_id, min(charttime) AS first_time, max(charttime) AS last_time,
       date_diff('minute', min(charttime), max(charttime)) AS span_min
FROM chartevents GROUP BY subject_id, hadm_id
"""

FIRST_VALUE = _over_cohort("""
SELECT microevent_id, subject_id, hadm_id, sab_time,
       first_value(sab_time) OVER (PARTITION BY subject_id, hadm_id
                                   ORDER BY sab_time ASC NULLS FIRST) AS first_time
FROM pos
""")

UNION_ALL = _over_cohort("""
SELECT subject_id, hadm_id, sab_time AS event_time, 'culture' AS kind FROM pos
UNION ALL
SELECT l.subject_id, l.hadm_id, l.charttime, 'low_anc' FROM labevents l
WHERE l.itemid IN (SELECT itemid FROM anc_items) AND l.valuenum < 0.5
""")

UNION_DISTINCT = """
SELECT subject_id, hadm_id FROM chartevents
UNION
SELECT subject_id, hadm_id FROM procedureevents
"""

DATETIME_DIFF = """
SELECT hadm_id, date_diff('minute', admittime, dischtime) AS diff_minutes,
       date_diff('hour', admittime, dischtime) AS diff_hours
FROM admissions
"""

DATETIME_ADD = """
SELECT hadm_id, admittime + INTERVAL 1 DAY AS plus_1_day, admittime + INTERVAL 30 DAY AS plus_30_days
FROM admissions
"""

# -- reports -------------------------------------------------------------------------

ONSET_CUTOFF_SWEEP = _over_cohort("""
, cut(cutoff_min) AS (VALUES (1440), (2880), (4320))
, kinds(onset) AS (VALUES ('early'), ('late'))
SELECT CAST(c.cutoff_min AS BIGINT) AS cutoff_min, k.onset,
       (SELECT count(*) FROM (
            SELECT DISTINCT t.subject_id, t.hadm_id FROM timed t
            WHERE (k.onset = 'late' AND t.onset_min > c.cutoff_min)
               OR (k.onset = 'early' AND t.onset_min <= c.cutoff_min))) AS n
FROM cut c CROSS JOIN kinds k
""")

HYPOTENSION_THRESHOLD_SWEEP = _over_cohort("""
, thr(threshold) AS (VALUES (90), (100))
, durs(min_duration) AS (VALUES (30), (60), (120))
, pts AS (
    SELECT t.threshold, s.subject_id, s.hadm_id, s.charttime, s.sbp_value < t.threshold AS low
    FROM sbp s CROSS JOIN thr t
)
, rec AS (
    SELECT l.threshold, l.subject_id, l.hadm_id, l.charttime,
           date_diff('minute', l.charttime, min(n.charttime)) AS duration_min
    FROM (SELECT DISTINCT threshold, subject_id, hadm_id, charttime FROM pts WHERE low) l
    JOIN pts n ON n.threshold = l.threshold AND n.subject_id = l.subject_id
              AND n.hadm_id = l.hadm_id AND NOT n.low AND n.charttime > l.charttime
    GROUP BY l.threshold, l.subject_id, l.hadm_id, l.charttime
)
SELECT CAST(t.threshold AS BIGINT) AS threshold, CAST(d.min_duration AS BIGINT) AS min_duration,
       (SELECT count(*) FROM rec r WHERE r.threshold = t.threshold
          AND r.duration_min >= d.min_duration) AS n
FROM thr t CROSS JOIN durs d
""")

ICD_CODE_AGREEMENT = _over_cohort("""
, lab AS (
    SELECT l.sab_type,
           EXISTS (SELECT 1 FROM dx WHERE dx.subject_id = l.subject_id
                     AND dx.hadm_id = l.hadm_id) AS coded
    FROM labels l
)
, groups(sab_type) AS (VALUES ('Hospital-Acquired'), ('Community-Acquired'), ('All'))
SELECT g.sab_type,
       (SELECT count(*) FROM lab WHERE g.sab_type IN (lab.sab_type, 'All')) AS index_events,
       (SELECT count(*) FROM lab WHERE g.sab_type IN (lab.sab_type, 'All') AND coded)
           AS coded_events,
       CAST((SELECT count(*) FROM lab WHERE g.sab_type IN (lab.sab_type, 'All') AND coded)
            AS DOUBLE)
         / nullif((SELECT count(*) FROM lab WHERE g.sab_type IN (lab.sab_type, 'All')), 0)
           AS share
FROM groups g
""")

ICD_PHENOTYPE_CROSSTAB = _over_cohort("""
, found AS (
    SELECT DISTINCT subject_id, hadm_id FROM labels
)
, pairs AS (
    SELECT f.hadm_id IS NOT NULL AS is_found, d.hadm_id IS NOT NULL AS is_coded
    FROM found f FULL OUTER JOIN dx d ON d.subject_id = f.subject_id AND d.hadm_id = f.hadm_id
)
, counts AS (
    SELECT count(*) FILTER (WHERE is_found AND is_coded) AS phenotype_and_code,
           count(*) FILTER (WHERE is_found AND NOT is_coded) AS phenotype_only,
           count(*) FILTER (WHERE is_coded AND NOT is_found) AS code_only
    FROM pairs
)
SELECT phenotype_and_code, phenotype_only, code_only,
       CAST(phenotype_and_code AS DOUBLE) / nullif(phenotype_and_code + phenotype_only, 0) AS code_sensitivity,
       CAST(phenotype_and_code AS DOUBLE) / nullif(phenotype_and_code + code_only, 0) AS culture_confirmed_share
FROM counts
""")

COHORT_BRANCH_COUNTS = _over_cohort("""
SELECT 'admissions' AS quantity, (SELECT count(*) FROM admissions) AS n
UNION ALL SELECT 'positive_cultures', (SELECT count(*) FROM pos)
UNION ALL SELECT 'late_index', (SELECT count(*) FROM late_idx)
UNION ALL SELECT 'early_index', (SELECT count(*) FROM early_idx)
UNION ALL SELECT 'both_kinds', (SELECT count(*) FROM (
    SELECT hadm_id FROM late_idx INTERSECT SELECT hadm_id FROM early_idx))
UNION ALL SELECT 'device', (SELECT count(*) FROM (
    SELECT DISTINCT subject_id, hadm_id, sab_time FROM crit_device))
UNION ALL SELECT 'surgery', (SELECT count(*) FROM (
    SELECT DISTINCT subject_id, hadm_id, sab_time FROM crit_surgery))
UNION ALL SELECT 'invasive', (SELECT count(*) FROM (
    SELECT DISTINCT subject_id, hadm_id, sab_time FROM crit_invasive))
UNION ALL SELECT 'neutropenia', (SELECT count(*) FROM crit_neut)
UNION ALL SELECT 'early_with_criteria', (SELECT count(*) FROM early_crit)
UNION ALL SELECT 'community_acquired', (SELECT count(*) FROM ca)
UNION ALL SELECT 'hospital_acquired', (SELECT count(*) FROM ha)
UNION ALL SELECT 'index_in_hypotension', (SELECT count(*) FROM (
    SELECT DISTINCT subject_id, hadm_id, sab_time FROM hyp_idx))
UNION ALL SELECT 'hospital_rows', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'rows_with_icd', (SELECT count(*) FROM cohort WHERE has_relevant_icd)
UNION ALL SELECT 'final_rows', (SELECT count(*) FROM cohort)
""")

# -- opt-in variants -----------------------------------------------------------------

FIRST_POSITIVE_CULTURE = _over_cohort("""
SELECT t.subject_id, t.hadm_id, t.sab_time,
       CASE WHEN t.onset_min > 2880 THEN 'late' ELSE 'early' END AS onset
FROM timed t
WHERE NOT EXISTS (SELECT 1 FROM timed u WHERE u.subject_id = t.subject_id
                    AND u.hadm_id = t.hadm_id AND u.sab_time < t.sab_time)
GROUP BY t.subject_id, t.hadm_id, t.sab_time, t.onset_min
""")

MERGED_HYPOTENSION_EPISODES = _over_cohort("""
, pts AS (
    SELECT subject_id, hadm_id, charttime, bool_or(is_low) AS low
    FROM sbp GROUP BY subject_id, hadm_id, charttime
)
, marked AS (
    SELECT *, lag(low) OVER (PARTITION BY subject_id, hadm_id ORDER BY charttime) AS prev_low
    FROM pts
)
, starts AS (
    SELECT subject_id, hadm_id, charttime AS spell_start,
           (SELECT min(n.charttime) FROM pts n WHERE n.subject_id = m.subject_id
              AND n.hadm_id = m.hadm_id AND NOT n.low AND n.charttime > m.charttime)
               AS recovery_time
    FROM marked m WHERE low AND (prev_low IS NULL OR NOT prev_low)
)
SELECT s.subject_id, s.hadm_id, s.spell_start, s.recovery_time,
       date_diff('minute', s.spell_start, s.recovery_time) AS duration_min,
       (SELECT count(*) FROM pts q WHERE q.subject_id = s.subject_id AND q.hadm_id = s.hadm_id
          AND q.low AND q.charttime >= s.spell_start AND q.charttime < s.recovery_time)
           AS low_times
FROM starts s WHERE s.recovery_time IS NOT NULL
""")

COMMUNITY_HYPOTENSION = _over_cohort("""
SELECT DISTINCT h.subject_id, h.hadm_id, h.sab_time, s.low_time, s.recovery_time, s.duration_min
FROM ca h
JOIN sustained s ON s.subject_id = h.subject_id AND s.hadm_id = h.hadm_id
JOIN admissions a ON a.subject_id = h.subject_id AND a.hadm_id = h.hadm_id
WHERE h.sab_time BETWEEN s.low_time AND s.recovery_time
  AND date_diff('minute', h.sab_time, s.recovery_time) >= 60
  AND h.sab_time BETWEEN a.admittime AND a.dischtime
""")

HYPOTENSION_EPISODE_COHORT = _over_cohort("""
, pts AS (
    SELECT subject_id, hadm_id, charttime, bool_or(is_low) AS low
    FROM sbp GROUP BY subject_id, hadm_id, charttime
)
, marked AS (
    SELECT *, lag(low) OVER (PARTITION BY subject_id, hadm_id ORDER BY charttime) AS prev_low
    FROM pts
)
, spells AS (
    SELECT subject_id, hadm_id, low_time, recovery_time,
           date_diff('minute', low_time, recovery_time) AS duration_min
    FROM (
        SELECT m.subject_id, m.hadm_id, m.charttime AS low_time,
               (SELECT min(n.charttime) FROM pts n WHERE n.subject_id = m.subject_id
                  AND n.hadm_id = m.hadm_id AND NOT n.low AND n.charttime > m.charttime)
                   AS recovery_time
        FROM marked m WHERE m.low AND (m.prev_low IS NULL OR NOT m.prev_low)
    ) WHERE recovery_time IS NOT NULL
        AND date_diff('minute', low_time, recovery_time) >= 60
)
, ep_idx AS (
    SELECT DISTINCT h.subject_id, h.hadm_id, h.sab_time, s.low_time, s.recovery_time,
           s.duration_min
    FROM ha h
    JOIN spells s ON s.subject_id = h.subject_id AND s.hadm_id = h.hadm_id
    JOIN admissions a ON a.subject_id = h.subject_id AND a.hadm_id = h.hadm_id
    WHERE h.sab_time BETWEEN s.low_time AND s.recovery_time
      AND date_diff('minute', h.sab_time, s.recovery_time) >= 60
      AND h.sab_time BETWEEN a.admittime AND a.dischtime
)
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
FROM ep_idx h
JOIN evidence v ON v.subject_id = h.subject_id AND v.hadm_id = h.hadm_id
               AND v.sab_time = h.sab_time
UNION ALL
SELECT * FROM ca_rows
""")

POST_DISCHARGE_ONSET = _over_cohort("""
SELECT p.subject_id, p.hadm_id, min(p.sab_time) AS sab_time, a.dischtime
FROM pos p JOIN admissions a ON a.hadm_id = p.hadm_id
WHERE date_diff('minute', a.dischtime, p.sab_time) > 0
  AND date_diff('minute', a.dischtime, p.sab_time) <= 2880
GROUP BY p.subject_id, p.hadm_id, a.dischtime
""")

NEUTROPENIA_UNIT_CHECKED = _over_cohort("""
, low_k AS (
    SELECT subject_id, CAST(charttime AS DATE) AS test_date FROM labevents
    WHERE itemid IN (SELECT itemid FROM anc_items)
      AND CASE valueuom WHEN 'K/uL' THEN valuenum WHEN 'x10E9/L' THEN valuenum
                        WHEN '#/uL' THEN valuenum / 1000 END < 0.5
)
SELECT e.subject_id, e.hadm_id, e.sab_time, count(DISTINCT l.test_date) AS low_anc_days
FROM early_idx e JOIN low_k l ON l.subject_id = e.subject_id
WHERE l.test_date BETWEEN CAST(e.sab_time AS DATE) - 3 AND CAST(e.sab_time AS DATE) + 3
GROUP BY e.subject_id, e.hadm_id, e.sab_time
HAVING count(DISTINCT l.test_date) >= 2
""")

CLINICAL_TABLES_LOAD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("admissions", "microbiologyevents", "procedureevents", "d_items",
                 "procedures_icd", "d_icd_procedures", "labevents", "d_labitems",
                 "chartevents", "diagnoses_icd"))

INLINE_CODE_TABLE = """
WITH codes(icd_code, icd_version) AS (
    VALUES ('A410', 10), ('B956', 10), ('P362', 10), ('R788', 10)
)
SELECT c.icd_code, CAST(c.icd_version AS BIGINT) AS icd_version,
       (SELECT count(*) FROM diagnoses_icd d
         WHERE d.icd_code = c.icd_code AND d.icd_version = c.icd_version) AS diagnosis_rows,
       (SELECT count(*) FROM (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd d
         WHERE d.icd_code = c.icd_code AND d.icd_version = c.icd_version)) AS admissions
FROM codes c
"""

SUBQUERY_REUSE = _over_cohort("""
SELECT subject_id, hadm_id, sab_time, admittime, 'late' AS onset FROM late_idx
UNION ALL
SELECT subject_id, hadm_id, sab_time, admittime, 'early' AS onset FROM early_idx
""")

MULTIPLY = _over_cohort("""
SELECT p.microevent_id, p.hadm_id, date_diff('hour', a.admittime, p.sab_time) AS onset_hours,
       date_diff('minute', a.admittime, p.sab_time) AS onset_min,
       date_diff('minute', a.admittime, p.sab_time) > 48 * 60 AS is_late
FROM pos p JOIN admissions a ON a.hadm_id = p.hadm_id
""")
