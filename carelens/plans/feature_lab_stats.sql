-- Table-wide lab counts, means and maxima and label counts of the uploaded features.
WITH labs AS (
  SELECT patient_id, icu_admit,
    CASE WHEN regexp_full_match(trim(WBC), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(WBC) AS DOUBLE)) THEN TRY_CAST(trim(WBC) AS DOUBLE) END AS WBC,
    CASE WHEN regexp_full_match(trim(Hemoglobin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(Hemoglobin) AS DOUBLE)) THEN TRY_CAST(trim(Hemoglobin) AS DOUBLE) END AS Hemoglobin,
    CASE WHEN regexp_full_match(trim(Creatinine), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(Creatinine) AS DOUBLE)) THEN TRY_CAST(trim(Creatinine) AS DOUBLE) END AS Creatinine
  FROM patient_features
)
SELECT count(WBC) AS wbc_count, avg(WBC) AS wbc_mean, max(WBC) AS wbc_max,
       count(Hemoglobin) AS hgb_count, avg(Hemoglobin) AS hgb_mean, max(Hemoglobin) AS hgb_max,
       count(Creatinine) AS cre_count, avg(Creatinine) AS cre_mean, max(Creatinine) AS cre_max,
       count(DISTINCT icu_admit) AS label_distinct, CAST(coalesce(sum(icu_admit), 0) AS BIGINT) AS label_positive
FROM labs
