-- Each encounter line's note text and ICU flag.
SELECT seq, PATIENT AS patient_id, coalesce(DESCRIPTION, '') || ' ' || coalesce(REASONCODE, '') || ' ' || coalesce(REASONDESCRIPTION, '') AS row_text, CASE WHEN lower(ENCOUNTERCLASS) = 'inpatient' AND contains(lower(DESCRIPTION), 'icu') THEN 1 ELSE 0 END AS icu_flag FROM encounters
