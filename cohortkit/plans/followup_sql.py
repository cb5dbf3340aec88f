"""Reference SQL (DuckDB dialect) for the follow-up queries, used to test the Spark plans.

Recurrence is a theta join with MIN; device exposure merges intervals over each whole
admission with running windows, unlike the bucketed Spark operator.
"""

from __future__ import annotations

from cohortkit.plans.cohort_sql import _over_cohort
from cohortkit.plans.table_queries_sql import (
    FIRST_POSITIVE_CULTURE,
    MERGED_HYPOTENSION_EPISODES,
    NEUTROPENIA_UNIT_CHECKED,
)

CULTURE_RECURRENCE = _over_cohort("""
, idx AS (
    SELECT subject_id, hadm_id, sab_time, 'late' AS onset FROM late_idx
    UNION ALL
    SELECT subject_id, hadm_id, sab_time, 'early' AS onset FROM early_idx
)
SELECT i.subject_id, i.hadm_id, i.sab_time, i.onset, min(p.sab_time) AS recurrence_time,
       date_diff('hour', i.sab_time, min(p.sab_time)) AS recurrence_hours
FROM idx i
JOIN pos p ON p.subject_id = i.subject_id AND p.sab_time > i.sab_time + INTERVAL 14 DAY
GROUP BY i.subject_id, i.hadm_id, i.sab_time, i.onset
""")

DEVICE_EXPOSURE = _over_cohort("""
, iv AS (
    SELECT d.subject_id, d.hadm_id, d.starttime, d.endtime
    FROM dev_rows d
    WHERE d.starttime IS NOT NULL AND d.endtime IS NOT NULL AND d.endtime >= d.starttime
)
, reach AS (
    SELECT *, max(endtime) OVER (PARTITION BY subject_id, hadm_id ORDER BY starttime, endtime
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM iv
)
, runs AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR starttime > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY subject_id, hadm_id ORDER BY starttime, endtime
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM reach
)
, merged AS (
    SELECT subject_id, hadm_id, run, min(starttime) AS lo, max(endtime) AS hi
    FROM runs GROUP BY subject_id, hadm_id, run
)
, per_adm AS (
    SELECT subject_id, hadm_id, count(*) AS episodes,
           sum(epoch_us(hi) - epoch_us(lo)) AS covered_us
    FROM merged GROUP BY subject_id, hadm_id
)
SELECT e.subject_id, e.hadm_id, e.sab_time,
       CAST(coalesce(p.episodes, 0) AS BIGINT) AS device_episodes,
       CAST(coalesce(p.covered_us, 0) AS DOUBLE) / 86400000000 AS device_days
FROM early_idx e
LEFT JOIN per_adm p ON p.subject_id = e.subject_id AND p.hadm_id = e.hadm_id
""")

DEVICE_DAYS_BEFORE_INDEX = _over_cohort("""
, iv AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, e.sab_time, epoch_us(d.starttime) AS lo,
           least(epoch_us(d.endtime), epoch_us(e.sab_time)) AS hi
    FROM early_idx e JOIN dev_rows d ON d.subject_id = e.subject_id AND d.hadm_id = e.hadm_id
    WHERE d.starttime < e.sab_time AND d.endtime >= d.starttime
)
, cuts AS (
    SELECT subject_id, hadm_id, sab_time, t,
           lead(t) OVER (PARTITION BY subject_id, hadm_id, sab_time ORDER BY t) AS u
    FROM (SELECT subject_id, hadm_id, sab_time, lo AS t FROM iv
          UNION SELECT subject_id, hadm_id, sab_time, hi FROM iv)
)
, covered AS (
    SELECT subject_id, hadm_id, sab_time, sum(u - t) AS us FROM cuts c
    WHERE EXISTS (SELECT 1 FROM iv WHERE iv.subject_id = c.subject_id AND iv.hadm_id = c.hadm_id
                    AND iv.sab_time = c.sab_time AND iv.lo <= c.t AND iv.hi >= c.u)
    GROUP BY subject_id, hadm_id, sab_time
)
SELECT e.subject_id, e.hadm_id, e.sab_time,
       CAST(coalesce(c.us, 0) AS DOUBLE) / 86400000000 AS device_days
FROM early_idx e LEFT JOIN covered c
  ON c.subject_id = e.subject_id AND c.hadm_id = e.hadm_id AND c.sab_time = e.sab_time
""")

PRE_CULTURE_FEATURES = _over_cohort("""
, readings AS (
    SELECT subject_id, 'chart' AS source, itemid, valueuom, charttime, valuenum FROM chartevents
    UNION
    SELECT subject_id, 'lab', itemid, valueuom, charttime, valuenum FROM labevents
)
, near AS (
    SELECT i.subject_id, i.hadm_id, i.sab_time, r.source, r.itemid, r.valueuom, r.charttime, r.valuenum
    FROM (SELECT * FROM late_idx UNION ALL SELECT * FROM early_idx) i
    JOIN readings r ON r.subject_id = i.subject_id AND r.charttime < i.sab_time
                   AND r.charttime >= i.sab_time - INTERVAL 24 HOUR
    WHERE r.valuenum IS NOT NULL AND NOT isnan(r.valuenum)
)
SELECT subject_id, hadm_id, sab_time, source, itemid, valueuom, count(*) AS readings,
       min(valuenum) AS lowest, median(valuenum) AS median, max(valuenum) AS highest,
       first(valuenum ORDER BY charttime DESC, valuenum) AS latest
FROM near GROUP BY ALL
""")

EXCESS_STAY = _over_cohort("""
, stays AS (
    SELECT *, epoch_us(dischtime) - epoch_us(admittime) AS stay FROM admissions
)
, infected AS (
    SELECT h.subject_id, h.hadm_id, h.sab_time, a.admission_type,
           epoch_us(h.sab_time) - epoch_us(a.admittime) AS elapsed,
           (epoch_us(a.dischtime) - epoch_us(h.sab_time)) / 86400000000 AS remaining_days
    FROM ha h JOIN stays a ON a.subject_id = h.subject_id AND a.hadm_id = h.hadm_id
    WHERE h.sab_time BETWEEN a.admittime AND a.dischtime
)
, compared AS (
    SELECT i.subject_id, i.hadm_id, i.sab_time, count(s.stay) AS controls, any_value(i.remaining_days) AS remaining_days,
           avg(s.stay - i.elapsed) / 86400000000 AS control_days
    FROM infected i LEFT JOIN (
        SELECT * FROM stays s WHERE NOT EXISTS (SELECT 1 FROM pos WHERE pos.hadm_id = s.hadm_id)
    ) s ON s.admission_type = i.admission_type AND s.stay >= i.elapsed
    GROUP BY i.subject_id, i.hadm_id, i.sab_time
)
SELECT *, remaining_days - control_days AS excess_days FROM compared
""")

SURGERY_WITHIN_30_DAYS = _over_cohort("""
SELECT e.subject_id, e.hadm_id, e.sab_time, max(CAST(p.chartdate AS DATE)) AS surgery_date,
       date_diff('day', max(CAST(p.chartdate AS DATE)), CAST(e.sab_time AS DATE)) AS days_since_surgery
FROM early_idx e JOIN procedures_icd p ON p.subject_id = e.subject_id
WHERE p.icd_code IN (SELECT icd_code FROM d_icd_procedures
                     WHERE regexp_matches(lower(long_title), 'surgery|procedure|operation'))
  AND date_diff('day', CAST(p.chartdate AS DATE), CAST(e.sab_time AS DATE)) BETWEEN 0 AND 30
GROUP BY e.subject_id, e.hadm_id, e.sab_time
""")

STATED_DEFINITION_COHORT = _over_cohort(f"""
, first_culture AS ({FIRST_POSITIVE_CULTURE})
, spells AS ({MERGED_HYPOTENSION_EPISODES})
, surgery AS ({SURGERY_WITHIN_30_DAYS})
, neutropenia AS ({NEUTROPENIA_UNIT_CHECKED})
, flagged AS (
    SELECT f.*, date_diff('minute', a.dischtime, f.sab_time) AS after_discharge,
           s.spell_start, s.recovery_time,
           (f.subject_id, f.hadm_id, f.sab_time) IN (SELECT (subject_id, hadm_id, sab_time) FROM crit_device) AS has_device,
           (f.subject_id, f.hadm_id, f.sab_time) IN (SELECT (subject_id, hadm_id, sab_time) FROM surgery) AS has_surgery,
           (f.subject_id, f.hadm_id, f.sab_time) IN (SELECT (subject_id, hadm_id, sab_time) FROM crit_invasive) AS has_invasive,
           (f.subject_id, f.hadm_id, f.sab_time) IN (SELECT (subject_id, hadm_id, sab_time) FROM neutropenia) AS has_neutropenia,
           (f.subject_id, f.hadm_id) IN (SELECT (subject_id, hadm_id) FROM dx) AS has_relevant_icd
    FROM first_culture f
    JOIN (SELECT DISTINCT subject_id, hadm_id, admittime, dischtime FROM admissions) a
      ON a.subject_id = f.subject_id AND a.hadm_id = f.hadm_id AND a.admittime <= f.sab_time
    JOIN spells s ON s.subject_id = f.subject_id AND s.hadm_id = f.hadm_id AND s.spell_start <= f.sab_time
     AND date_diff('minute', f.sab_time, s.recovery_time) >= 60
)
SELECT subject_id, hadm_id, sab_time,
       CASE WHEN onset = 'late' OR has_device OR has_surgery OR has_invasive OR has_neutropenia
              OR after_discharge >= 1 THEN 'Hospital-Acquired' ELSE 'Community-Acquired' END AS sab_type,
       spell_start AS hypotension_starts, recovery_time AS hypotension_recover,
       has_device, has_surgery, has_invasive, has_neutropenia, has_relevant_icd
FROM flagged WHERE after_discharge <= 2880
""")
