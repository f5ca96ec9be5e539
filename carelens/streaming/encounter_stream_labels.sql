-- Final streamed encounter labels: rows per patient (repeats counted) and the any-ICU label.
SELECT PATIENT AS patient_id, count(*) AS encounter_rows,
       CAST(max(CASE WHEN lower(ENCOUNTERCLASS) = 'inpatient' AND contains(lower(DESCRIPTION), 'icu') THEN 1 ELSE 0 END) AS INTEGER) AS icu_admit
FROM encounters WHERE PATIENT IS NOT NULL GROUP BY PATIENT
