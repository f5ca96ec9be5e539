-- Per patient: note from the first five encounters in file order and the any-ICU label.
WITH enc AS (
  SELECT patient_id, string_agg(CASE WHEN rn <= 5 THEN t END, ' ' ORDER BY seq) AS note,
         CAST(max(f) AS INTEGER) AS icu_admit
  FROM (SELECT seq, PATIENT AS patient_id, coalesce(DESCRIPTION, '') || ' ' || coalesce(REASONCODE, '') || ' ' || coalesce(REASONDESCRIPTION, '') AS t, CASE WHEN lower(ENCOUNTERCLASS) = 'inpatient' AND contains(lower(DESCRIPTION), 'icu') THEN 1 ELSE 0 END AS f,
               row_number() OVER (PARTITION BY PATIENT ORDER BY seq) AS rn
        FROM encounters WHERE PATIENT IS NOT NULL) r
  GROUP BY patient_id
)
SELECT patient_id, note, icu_admit FROM enc
