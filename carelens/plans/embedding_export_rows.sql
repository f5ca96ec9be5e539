-- Exported embedding rows without the vector: id, combined text and effective label.
WITH enc AS (
  SELECT patient_id, string_agg(CASE WHEN rn <= 5 THEN t END, ' ' ORDER BY seq) AS note,
         CAST(max(f) AS INTEGER) AS icu_admit
  FROM (SELECT seq, PATIENT AS patient_id, coalesce(DESCRIPTION, '') || ' ' || coalesce(REASONCODE, '') || ' ' || coalesce(REASONDESCRIPTION, '') AS t, CASE WHEN lower(ENCOUNTERCLASS) = 'inpatient' AND contains(lower(DESCRIPTION), 'icu') THEN 1 ELSE 0 END AS f,
               row_number() OVER (PARTITION BY PATIENT ORDER BY seq) AS rn
        FROM encounters WHERE PATIENT IS NOT NULL) r
  GROUP BY patient_id
),
cond AS (
  SELECT patient_id, string_agg(t, ' ' ORDER BY seq) AS conditions_text
  FROM (SELECT seq, PATIENT AS patient_id, coalesce(CODE, '') || ' ' || coalesce(DESCRIPTION, '') AS t,
               row_number() OVER (PARTITION BY PATIENT ORDER BY seq) AS rn
        FROM conditions WHERE PATIENT IS NOT NULL) r
  WHERE rn <= 5 GROUP BY patient_id
),
first_labs AS (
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
),
roster AS (SELECT DISTINCT Id AS patient_id FROM patients),
j AS (
  SELECT r.patient_id, e.note, e.icu_admit, c.conditions_text AS conditions_text, l.WBC, l.Hemoglobin, l.Creatinine
  FROM roster r
  LEFT JOIN enc e ON e.patient_id = r.patient_id
  LEFT JOIN cond c ON c.patient_id = r.patient_id
  LEFT JOIN labs l ON l.patient_id = r.patient_id
),
m2 AS (SELECT median(WBC) AS w, median(Hemoglobin) AS h, median(Creatinine) AS c FROM j),
built AS (
  SELECT patient_id, note, icu_admit, conditions_text,
         coalesce(WBC, m2.w) AS WBC, coalesce(Hemoglobin, m2.h) AS Hemoglobin, coalesce(Creatinine, m2.c) AS Creatinine,
         concat_ws('. ', CASE WHEN regexp_matches(note, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN note END,
                         CASE WHEN regexp_matches(conditions_text, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN conditions_text END) AS combined_text
  FROM j, m2
),
positives AS (SELECT coalesce(sum(icu_admit), 0) AS n FROM built)
SELECT patient_id, combined_text AS note,
       CAST(CASE WHEN positives.n = 0 THEN CASE WHEN WBC > 12 OR Creatinine > 2 THEN 1 ELSE 0 END
                 ELSE coalesce(icu_admit, 0) END AS INTEGER) AS icu_admit
FROM built, positives
