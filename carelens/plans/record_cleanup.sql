-- What becomes of each line of the event tables when they are cleaned.
WITH ids AS (SELECT DISTINCT Id FROM patients),
alone AS (SELECT lower(trim(Id)) AS plain, min(Id) AS only_id FROM ids GROUP BY ALL HAVING count(*) = 1),
enc AS (SELECT e.*, coalesce(i.Id, a.only_id) AS patient_id FROM encounters e
        LEFT JOIN ids i ON i.Id = e.PATIENT LEFT JOIN alone a ON a.plain = lower(trim(e.PATIENT))),
obs AS (SELECT e.*, coalesce(i.Id, a.only_id) AS patient_id FROM observations e
        LEFT JOIN ids i ON i.Id = e.PATIENT LEFT JOIN alone a ON a.plain = lower(trim(e.PATIENT))),
cond AS (SELECT e.*, coalesce(i.Id, a.only_id) AS patient_id FROM conditions e
         LEFT JOIN ids i ON i.Id = e.PATIENT LEFT JOIN alone a ON a.plain = lower(trim(e.PATIENT))),
lines AS (
  SELECT 'encounters' AS table_name, seq, PATIENT, patient_id,
    seq > min(seq) OVER (PARTITION BY coalesce(patient_id, PATIENT), Id, START, STOP, ORGANIZATION, ENCOUNTERCLASS, CODE,
      DESCRIPTION, BASE_ENCOUNTER_COST, TOTAL_CLAIM_COST, PAYER_COVERAGE, REASONCODE, REASONDESCRIPTION) AS is_copy FROM enc
  UNION ALL
  SELECT 'observations', seq, PATIENT, patient_id,
    seq > min(seq) OVER (PARTITION BY coalesce(patient_id, PATIENT), DATE, ENCOUNTER, CATEGORY, CODE, DESCRIPTION, VALUE,
      UNITS, TYPE) FROM obs
  UNION ALL
  SELECT 'conditions', seq, PATIENT, patient_id,
    seq > min(seq) OVER (PARTITION BY coalesce(patient_id, PATIENT), START, STOP, ENCOUNTER, CODE, DESCRIPTION) FROM cond
)
SELECT table_name, seq, patient_id, CASE WHEN is_copy THEN 'repeated' WHEN patient_id IS NULL THEN 'orphan'
  WHEN patient_id <> PATIENT THEN 'repaired' ELSE 'kept' END AS status
FROM lines
