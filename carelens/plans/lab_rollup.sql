-- Per observed patient: first parseable labs, gaps filled with the observed-patient median.
WITH first_labs AS (
  SELECT patient_id,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'WBC' AND v IS NOT NULL) AS WBC,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'Hemoglobin' AND v IS NOT NULL) AS Hemoglobin,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'Creatinine' AND v IS NOT NULL) AS Creatinine
  FROM (SELECT PATIENT AS patient_id, DESCRIPTION, seq, CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)) THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
        FROM observations WHERE PATIENT IS NOT NULL) o
  GROUP BY patient_id
),
labs AS (
  SELECT p.patient_id, coalesce(p.WBC, m.w) AS WBC, coalesce(p.Hemoglobin, m.h) AS Hemoglobin,
         coalesce(p.Creatinine, m.c) AS Creatinine
  FROM first_labs p, (SELECT median(WBC) AS w, median(Hemoglobin) AS h, median(Creatinine) AS c FROM first_labs) m
)
SELECT patient_id, WBC, Hemoglobin, Creatinine FROM labs
