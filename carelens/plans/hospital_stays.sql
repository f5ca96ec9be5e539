-- Admissions of a patient that overlap or touch, as one stay each, with first intensive care, the stay before and peak labs.
WITH lines AS (
  SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id ORDER BY seq) = 1
),
spans AS (
  SELECT PATIENT AS patient_id, START AS a, greatest(START, coalesce(STOP, START)) AS b,
         CASE WHEN contains(lower(DESCRIPTION), 'icu') THEN START END AS icu
  FROM lines WHERE PATIENT IS NOT NULL AND lower(ENCOUNTERCLASS) = 'inpatient'
),
-- A stay starts where no other admission that began earlier still lasts.
starts AS (
  SELECT DISTINCT patient_id, a AS stay_start FROM spans s
  WHERE NOT EXISTS (SELECT 1 FROM spans o WHERE o.patient_id = s.patient_id AND o.a < s.a AND o.b >= s.a)
),
stays AS (
  SELECT t.patient_id, t.stay_start, max(s.b) AS stay_end, count(*) AS admissions, min(s.icu) AS icu_start
  FROM spans s ASOF JOIN starts t ON s.patient_id = t.patient_id AND s.a >= t.stay_start
  GROUP BY ALL
),
labs AS (
  SELECT PATIENT AS patient_id, DATE, DESCRIPTION,
    (CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)) THEN TRY_CAST(trim(VALUE) AS DOUBLE) END)
      / CASE WHEN DESCRIPTION = 'Creatinine' AND lower(trim(UNITS)) = 'umol/l' THEN 88.4 ELSE 1 END AS v
  FROM observations
)
SELECT s.patient_id, stay_start::TIMESTAMP AS stay_start, stay_end::TIMESTAMP AS stay_end, admissions, icu_start::TIMESTAMP AS icu_start,
  (SELECT max(p.stay_end)::TIMESTAMP FROM stays p WHERE p.patient_id = s.patient_id AND p.stay_start < s.stay_start) AS previous_end,
  max(v) FILTER (WHERE DESCRIPTION = 'WBC') AS WBC_max, max(v) FILTER (WHERE DESCRIPTION = 'Creatinine') AS Creatinine_max
FROM stays s LEFT JOIN labs l ON l.patient_id = s.patient_id AND l.DATE BETWEEN stay_start AND stay_end
GROUP BY ALL
