-- Per patient: the text of the first five diagnoses in file order.
WITH cond AS (
  SELECT patient_id, string_agg(t, ' ' ORDER BY seq) AS conditions_text
  FROM (SELECT seq, PATIENT AS patient_id, coalesce(CODE, '') || ' ' || coalesce(DESCRIPTION, '') AS t,
               row_number() OVER (PARTITION BY PATIENT ORDER BY seq) AS rn
        FROM conditions WHERE PATIENT IS NOT NULL) r
  WHERE rn <= 5 GROUP BY patient_id
)
SELECT patient_id, conditions_text FROM cond
