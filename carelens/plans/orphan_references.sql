-- Event rows whose patient reference is null or names no listed patient, per table.
WITH known AS (SELECT DISTINCT Id FROM patients),
t AS (
  SELECT 'encounters' AS table_name, PATIENT FROM encounters
  UNION ALL SELECT 'observations', PATIENT FROM observations
  UNION ALL SELECT 'conditions', PATIENT FROM conditions
)
SELECT table_name, count(*) AS "rows",
       count(*) FILTER (WHERE PATIENT IS NULL) AS null_patient,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND k.Id IS NULL) AS unknown_patient,
       count(DISTINCT PATIENT) FILTER (WHERE PATIENT IS NOT NULL AND k.Id IS NULL) AS unknown_distinct
FROM t LEFT JOIN known k ON k.Id = t.PATIENT
GROUP BY table_name
