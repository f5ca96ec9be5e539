-- Exact median of each lab over observed patients.
WITH first_labs AS (
  SELECT patient_id,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'WBC' AND v IS NOT NULL) AS WBC,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'Hemoglobin' AND v IS NOT NULL) AS Hemoglobin,
    arg_min(v, seq) FILTER (WHERE DESCRIPTION = 'Creatinine' AND v IS NOT NULL) AS Creatinine
  FROM (SELECT PATIENT AS patient_id, DESCRIPTION, seq, CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)) THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS v
        FROM observations WHERE PATIENT IS NOT NULL) o
  GROUP BY patient_id
)
SELECT median(WBC) AS WBC_median, median(Hemoglobin) AS Hemoglobin_median, median(Creatinine) AS Creatinine_median FROM first_labs
