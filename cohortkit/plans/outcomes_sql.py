"""Reference SQL (DuckDB dialect) for rates, isolates, survival and severity, used to test the Spark plans.

Written the plain way: days are listed one by one, isolates are followed by recursion, and
sums run over whole stays.
"""

from __future__ import annotations

from cohortkit.plans.cohort_sql import _over_cohort

_FIRST_CULTURE = """
, first_pos AS (
    SELECT t.subject_id, t.hadm_id, t.sab_time FROM timed t
    WHERE NOT EXISTS (SELECT 1 FROM timed u WHERE u.subject_id = t.subject_id
                        AND u.hadm_id = t.hadm_id AND u.sab_time < t.sab_time)
    GROUP BY t.subject_id, t.hadm_id, t.sab_time, t.onset_min
)
, infected AS (
    SELECT f.*, l.sab_type, a.admittime, a.dischtime, a.admission_type, a.hospital_expire_flag
    FROM first_pos f JOIN labels l USING (subject_id, hadm_id, sab_time)
    JOIN (SELECT DISTINCT subject_id, hadm_id, admittime, dischtime, admission_type, hospital_expire_flag
          FROM admissions) a USING (subject_id, hadm_id)
    WHERE f.sab_time BETWEEN a.admittime AND a.dischtime
)
"""

INFECTION_RATE_MONTHLY = _over_cohort(_FIRST_CULTURE + """
, dates AS (
    SELECT unnest(generate_series(CAST(admittime AS DATE),
                                  greatest(CAST(dischtime AS DATE) - 1, CAST(admittime AS DATE)), INTERVAL 1 DAY)) AS d
    FROM admissions WHERE dischtime >= admittime
)
, counted AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, 1 AS days, 0 AS events FROM dates
    UNION ALL
    SELECT CAST(date_trunc('month', sab_time) AS DATE), 0, 1 FROM first_pos f
    WHERE EXISTS (SELECT 1 FROM ha WHERE ha.subject_id = f.subject_id AND ha.hadm_id = f.hadm_id AND ha.sab_time = f.sab_time)
)
SELECT month, CAST(sum(days) AS BIGINT) AS patient_days, CAST(sum(events) AS BIGINT) AS events,
       CASE WHEN sum(days) > 0 THEN sum(events) * 10000 / sum(days) END AS rate
FROM counted GROUP BY month
""")

FIRST_ISOLATES = """
WITH RECURSIVE dates AS (
    SELECT DISTINCT subject_id, CAST(chartdate AS DATE) AS d FROM microbiologyevents
    WHERE contains(lower(spec_type_desc), 'blood') AND contains(lower(org_name), 'staph')
      AND contains(lower(org_name), 'aureus') AND chartdate IS NOT NULL
),
counted AS (
    SELECT subject_id, min(d) AS d, CAST(1 AS BIGINT) AS isolate FROM dates GROUP BY subject_id
    UNION ALL
    SELECT c.subject_id, (SELECT min(n.d) FROM dates n WHERE n.subject_id IS NOT DISTINCT FROM c.subject_id AND n.d >= c.d + 14), c.isolate + 1
    FROM counted c
    WHERE EXISTS (SELECT 1 FROM dates n WHERE n.subject_id IS NOT DISTINCT FROM c.subject_id AND n.d >= c.d + 14)
)
SELECT c.subject_id, c.d AS isolate_date, c.isolate,
       (SELECT count(*) FROM dates r WHERE r.subject_id IS NOT DISTINCT FROM c.subject_id AND r.d > c.d AND r.d < c.d + 14) AS repeats
FROM counted c
"""

SURVIVAL_AFTER_INFECTION = _over_cohort(_FIRST_CULTURE + """
, ended AS (
    SELECT sab_type, CAST(floor((epoch_us(dischtime) - epoch_us(sab_time)) / 86400000000) AS BIGINT) AS day,
           coalesce(hospital_expire_flag = 1, false) AS died
    FROM infected
)
, days AS (
    SELECT e.sab_type, e.day, count(*) FILTER (WHERE died) AS deaths, count(*) FILTER (WHERE NOT died) AS discharges,
           (SELECT count(*) FROM ended o WHERE o.sab_type = e.sab_type AND o.day >= e.day) AS at_risk
    FROM ended e GROUP BY e.sab_type, e.day
)
SELECT d.sab_type, d.day, d.at_risk, d.deaths, d.discharges,
       (SELECT product(1 - o.deaths / o.at_risk) FROM days o WHERE o.sab_type = d.sab_type AND o.day <= d.day) AS survival
FROM days d
""")

CARE_SEQUENCE = _over_cohort("""
, events AS (
    SELECT subject_id, hadm_id, sab_time FROM late_idx UNION SELECT subject_id, hadm_id, sab_time FROM early_idx
)
, points AS (
    SELECT subject_id, hadm_id, charttime, bool_or(is_low) AS low FROM sbp GROUP BY ALL
)
, spells AS (
    SELECT subject_id, hadm_id, min(charttime) AS spell_start, recovery_time
    FROM (SELECT p.*, (SELECT min(n.charttime) FROM points n WHERE n.subject_id = p.subject_id AND n.hadm_id = p.hadm_id
                         AND NOT n.low AND n.charttime > p.charttime) AS recovery_time
          FROM points p WHERE low)
    WHERE recovery_time IS NOT NULL GROUP BY subject_id, hadm_id, recovery_time
)
SELECT e.subject_id, e.hadm_id, e.sab_time, d.endtime AS removal_time, s.spell_start, s.recovery_time
FROM events e
JOIN dev_rows d ON d.subject_id = e.subject_id AND d.hadm_id = e.hadm_id
JOIN spells s ON s.subject_id = e.subject_id AND s.hadm_id = e.hadm_id
WHERE d.starttime <= e.sab_time AND e.sab_time < d.endtime AND d.endtime <= s.spell_start
  AND d.endtime <= e.sab_time + INTERVAL 48 HOUR AND s.spell_start <= d.endtime + INTERVAL 48 HOUR
  AND s.recovery_time <= s.spell_start + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY e.subject_id, e.hadm_id, e.sab_time ORDER BY d.endtime, s.spell_start) = 1
""")

PRESSURE_BURDEN = _over_cohort("""
, readings AS (
    SELECT subject_id, hadm_id, stay_id, charttime, min(valuenum) AS v FROM chartevents
    WHERE itemid IN (SELECT itemid FROM sbp_items) AND valuenum BETWEEN 20 AND 300
    GROUP BY subject_id, hadm_id, stay_id, charttime
)
, steps AS (
    SELECT *, lag(v) OVER stay AS u,
           (epoch_us(charttime) - epoch_us(lag(charttime) OVER stay)) / 3600000000 AS h
    FROM readings WINDOW stay AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime)
)
, parts AS (
    SELECT *, CASE WHEN u IS NULL OR least(u, v) >= 100 THEN 0
                   WHEN greatest(u, v) <= 100 THEN h
                   ELSE h * (100 - least(u, v)) / abs(u - v) END AS low_h
    FROM steps
)
, sums AS (
    SELECT subject_id, hadm_id, stay_id, (epoch_us(max(charttime)) - epoch_us(min(charttime))) / 3600000000 AS observed_hours,
           CAST(sum(low_h) AS DOUBLE) AS low_hours,
           sum(CASE WHEN low_h = 0 THEN 0 ELSE low_h * (200 - least(u, v) - least(greatest(u, v), 100)) / 2 END) AS burden
    FROM parts GROUP BY subject_id, hadm_id, stay_id
)
SELECT *, CASE WHEN observed_hours > 0 THEN burden / observed_hours END AS mean_depth FROM sums
""")

ANTIBIOGRAM_ROLLUP = """
WITH results AS (
    SELECT subject_id, year(chartdate) AS year, lower(trim(spec_type_desc, ' ')) AS specimen, lower(trim(ab_name, ' ')) AS antibiotic,
           CASE WHEN contains(lower(org_name), 'staph') AND contains(lower(org_name), 'aureus')
                THEN 'staphylococcus aureus' ELSE lower(trim(org_name, ' ')) END AS organism,
           upper(trim(interpretation, ' ')) AS result
    FROM microbiologyevents
    WHERE org_name IS NOT NULL AND ab_name IS NOT NULL AND upper(trim(interpretation, ' ')) IN ('S', 'I', 'R')
)
SELECT organism, specimen, antibiotic, year, count(DISTINCT subject_id) AS patients,
       count(DISTINCT subject_id) FILTER (WHERE result = 'R') AS resistant,
       count(DISTINCT subject_id) FILTER (WHERE result = 'R') / count(DISTINCT subject_id) AS share
FROM results GROUP BY CUBE (organism, specimen, antibiotic, year)
"""

HOURLY_VITAL_COURSE = _over_cohort("""
, events AS (
    SELECT subject_id, hadm_id, sab_time FROM late_idx UNION SELECT subject_id, hadm_id, sab_time FROM early_idx
)
, near AS (
    SELECT DISTINCT e.subject_id, e.hadm_id, e.sab_time, c.itemid, c.valueuom, c.charttime, c.valuenum,
           CAST(floor((epoch_us(c.charttime) - epoch_us(e.sab_time)) / 3600000000) AS BIGINT) AS hour
    FROM events e JOIN chartevents c ON c.subject_id = e.subject_id
     AND c.charttime >= e.sab_time - INTERVAL 24 HOUR AND c.charttime < e.sab_time + INTERVAL 48 HOUR
    WHERE c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
)
, hours AS (
    SELECT subject_id, hadm_id, sab_time, itemid, valueuom, unnest(generate_series(min(hour), max(hour))) AS hour
    FROM near GROUP BY subject_id, hadm_id, sab_time, itemid, valueuom
)
SELECT h.subject_id, h.hadm_id, h.sab_time, h.itemid, h.valueuom, h.hour,
       arg_min(n.valuenum, (-epoch_us(n.charttime), n.valuenum)) AS value, count(*) FILTER (WHERE n.hour = h.hour) AS readings
FROM hours h JOIN near n ON n.subject_id = h.subject_id AND n.hadm_id = h.hadm_id AND n.sab_time = h.sab_time
 AND n.itemid = h.itemid AND n.valueuom IS NOT DISTINCT FROM h.valueuom AND n.hour <= h.hour
GROUP BY h.subject_id, h.hadm_id, h.sab_time, h.itemid, h.valueuom, h.hour
""")

OUTBREAK_CLUSTERS = """
WITH RECURSIVE results AS (
    SELECT subject_id, hadm_id, lower(trim(ab_name, ' ')) AS ab, bool_or(upper(trim(interpretation, ' ')) = 'R') AS r,
           bool_or(upper(trim(interpretation, ' ')) = 'S') AS s
    FROM microbiologyevents
    WHERE contains(lower(spec_type_desc), 'blood') AND contains(lower(org_name), 'staph')
      AND contains(lower(org_name), 'aureus') AND ab_name IS NOT NULL
    GROUP BY ALL
),
stays AS (
    SELECT DISTINCT a.subject_id, a.hadm_id, a.admittime, a.dischtime FROM admissions a
    WHERE EXISTS (SELECT 1 FROM results r WHERE r.subject_id = a.subject_id AND r.hadm_id = a.hadm_id)
),
linked AS (
    SELECT DISTINCT x.hadm_id AS a, x.subject_id, y.hadm_id AS b FROM stays x JOIN stays y
      ON x.subject_id <> y.subject_id AND x.admittime <= y.dischtime AND y.admittime <= x.dischtime
    WHERE EXISTS (SELECT 1 FROM results p JOIN results q ON p.ab = q.ab
                  WHERE p.subject_id = x.subject_id AND p.hadm_id = x.hadm_id AND q.subject_id = y.subject_id
                    AND q.hadm_id = y.hadm_id AND p.r AND q.r)
      AND NOT EXISTS (SELECT 1 FROM results p JOIN results q ON p.ab = q.ab
                  WHERE p.subject_id = x.subject_id AND p.hadm_id = x.hadm_id AND q.subject_id = y.subject_id
                    AND q.hadm_id = y.hadm_id
                    AND ((p.r AND q.s AND q.r IS NOT TRUE) OR (q.r AND p.s AND p.r IS NOT TRUE)))
),
reached AS (
    SELECT a, a AS b FROM linked
    UNION
    SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b
),
clusters AS (
    SELECT a AS hadm_id, min(b) AS cluster FROM reached GROUP BY a
)
SELECT c.cluster, c.hadm_id, l.subject_id,
       (SELECT count(DISTINCT m.subject_id) FROM clusters d JOIN linked m ON m.a = d.hadm_id WHERE d.cluster = c.cluster) AS patients,
       count(*) AS links
FROM clusters c JOIN linked l ON l.a = c.hadm_id GROUP BY c.cluster, c.hadm_id, l.subject_id
"""

COHORT_BASELINE_TABLE = _over_cohort(_FIRST_CULTURE + """
, points AS (
    SELECT subject_id, hadm_id, charttime, bool_or(is_low) AS low FROM sbp GROUP BY ALL
)
, facts AS (
    SELECT i.sab_type, (epoch_us(i.dischtime) - epoch_us(i.admittime)) / 86400000000 AS stay_days,
           coalesce(i.hospital_expire_flag = 1, false)::INT AS died,
           EXISTS (SELECT 1 FROM admissions n WHERE n.subject_id = i.subject_id AND n.admittime > i.dischtime
                     AND n.admittime <= i.dischtime + INTERVAL 30 DAY)::INT AS readmitted,
           EXISTS (SELECT 1 FROM microbiologyevents m JOIN pos p ON p.microevent_id = m.microevent_id
                   WHERE m.subject_id = i.subject_id AND m.hadm_id = i.hadm_id AND m.charttime = i.sab_time
                     AND upper(trim(m.ab_name)) = 'OXACILLIN' AND upper(trim(m.interpretation)) = 'R')::INT AS resistant,
           EXISTS (SELECT 1 FROM dx WHERE dx.subject_id = i.subject_id AND dx.hadm_id = i.hadm_id)::INT AS coded,
           EXISTS (SELECT 1 FROM points s WHERE s.subject_id = i.subject_id AND s.hadm_id = i.hadm_id AND s.low AND s.charttime <= i.sab_time
                     AND NOT EXISTS (SELECT 1 FROM points n WHERE n.subject_id = s.subject_id AND n.hadm_id = s.hadm_id AND NOT n.low
                                       AND n.charttime > s.charttime AND date_diff('minute', i.sab_time, n.charttime) < 60)
                     AND EXISTS (SELECT 1 FROM points n WHERE n.subject_id = s.subject_id AND n.hadm_id = s.hadm_id AND NOT n.low
                                   AND n.charttime > s.charttime))::INT AS low_pressure
    FROM infected i
)
, long AS (
    SELECT sab_type, unnest(['stay_days', 'died', 'readmitted', 'resistant', 'coded', 'low_pressure']) AS characteristic,
           unnest([stay_days, died, readmitted, resistant, coded, low_pressure]) AS x FROM facts
)
, sums AS (
    SELECT characteristic, avg(x) FILTER (WHERE sab_type = 'Hospital-Acquired') AS hospital_mean,
           avg(x) FILTER (WHERE sab_type = 'Community-Acquired') AS community_mean,
           sqrt((var_pop(x) FILTER (WHERE sab_type = 'Hospital-Acquired') + var_pop(x) FILTER (WHERE sab_type = 'Community-Acquired')) / 2) AS sd
    FROM (SELECT * FROM long UNION ALL
          SELECT NULL, unnest(['stay_days', 'died', 'readmitted', 'resistant', 'coded', 'low_pressure']), NULL)
    GROUP BY characteristic
)
SELECT characteristic, hospital_mean, community_mean,
       CASE WHEN sd > 0 THEN (hospital_mean - community_mean) / sd END AS difference
FROM sums
""")

_FAULTS = []
for _table in ("microbiologyevents", "chartevents", "labevents", "procedureevents", "procedures_icd", "diagnoses_icd"):
    _FAULTS.append((_table, "stay", "t.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions a "
                                    "WHERE a.hadm_id = t.hadm_id AND a.subject_id = t.subject_id)"))
for _table, _known, _code in (("chartevents", "d_items", "itemid"), ("procedureevents", "d_items", "itemid"),
                              ("labevents", "d_labitems", "itemid"), ("procedures_icd", "d_icd_procedures", "icd_code")):
    _FAULTS.append((_table, "code", f"NOT EXISTS (SELECT 1 FROM {_known} d WHERE d.{_code} = t.{_code})"))
_FAULTS += [("admissions", "times", "t.dischtime < t.admittime"), ("procedureevents", "times", "t.endtime < t.starttime")]

BROKEN_RECORDS_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{fault}' AS fault, count(*) AS checked, count(*) FILTER (WHERE {test}) AS broken FROM {table} t"
    for table, fault, test in _FAULTS)
