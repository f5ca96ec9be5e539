-- Each hospital admission with the patient's latest labs before it began.
WITH lines AS (
  SELECT PATIENT, DATE, seq, DESCRIPTION, CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)) THEN TRY_CAST(trim(VALUE) AS DOUBLE) END
      / CASE WHEN DESCRIPTION = 'Creatinine' AND lower(trim(UNITS)) = 'umol/l' THEN 88.4 ELSE 1 END AS v
  FROM observations
),
first_lines AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY Id ORDER BY seq) = 1),
admissions AS (SELECT * FROM first_lines WHERE PATIENT IS NOT NULL AND lower(ENCOUNTERCLASS) = 'inpatient')
SELECT a.Id AS encounter_id, a.PATIENT AS patient_id, CAST(a.START AS TIMESTAMP) AS start,
  arg_max(v, (l.DATE, l.seq)) FILTER (WHERE l.DESCRIPTION = 'WBC') AS WBC,
  arg_max(v, (l.DATE, l.seq)) FILTER (WHERE l.DESCRIPTION = 'Hemoglobin') AS Hemoglobin,
  arg_max(v, (l.DATE, l.seq)) FILTER (WHERE l.DESCRIPTION = 'Creatinine') AS Creatinine,
  CASE WHEN contains(lower(any_value(a.DESCRIPTION)), 'icu') THEN 1 ELSE 0 END AS icu_admit
FROM admissions a LEFT JOIN lines l ON l.PATIENT = a.PATIENT AND l.DATE < a.START AND l.v IS NOT NULL
GROUP BY a.Id, a.PATIENT, a.START
