-- How the alerts of all patients agree with the real label, overall and by attribute.
WITH valid AS (
  SELECT patient_id, note, CAST(embedding AS DOUBLE[]) AS v
  FROM patient_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 384
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
labs AS (
  SELECT patient_id, icu_admit,
    CASE WHEN regexp_full_match(trim(WBC), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(WBC) AS DOUBLE)) THEN TRY_CAST(trim(WBC) AS DOUBLE) END AS WBC,
    CASE WHEN regexp_full_match(trim(Hemoglobin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(Hemoglobin) AS DOUBLE)) THEN TRY_CAST(trim(Hemoglobin) AS DOUBLE) END AS Hemoglobin,
    CASE WHEN regexp_full_match(trim(Creatinine), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(Creatinine) AS DOUBLE)) THEN TRY_CAST(trim(Creatinine) AS DOUBLE) END AS Creatinine
  FROM patient_features
),
q AS (SELECT patient_id, any_value(v) AS v FROM valid GROUP BY patient_id),
knn AS (
  SELECT patient_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
    SELECT q.patient_id, b.patient_id AS neighbor_id, greatest(0.0, least(2.0, 1.0 - list_dot_product(q.v, b.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(b.v, b.v))))) AS distance,
      row_number() OVER (PARTITION BY q.patient_id ORDER BY round(greatest(0.0, least(2.0, 1.0 - list_dot_product(q.v, b.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(b.v, b.v))))), 12), b.patient_id) AS rank
    FROM q q CROSS JOIN valid b 
  ) t WHERE rank <= 10
),
maxes AS (SELECT max(Creatinine) AS max_c, max(WBC) AS max_w FROM labs),
scores AS (
  SELECT k.patient_id, avg(((coalesce(l.Creatinine, 0.0) / nullif(m.max_c, 0.0)) + (coalesce(l.WBC, 0.0) / nullif(m.max_w, 0.0)) + (1.0 - k.distance)) / 3.0) AS heuristic_risk_score
  FROM knn k LEFT JOIN labs l ON l.patient_id = k.neighbor_id CROSS JOIN maxes m
  GROUP BY k.patient_id
),
known AS (SELECT DISTINCT Id, GENDER, RACE, ETHNICITY FROM patients),
rated AS (
  SELECT s.heuristic_risk_score >= 0.5 AS flag, f.icu_admit AS real_case, coalesce(GENDER, 'unknown') AS GENDER,
    coalesce(RACE, 'unknown') AS RACE, coalesce(ETHNICITY, 'unknown') AS ETHNICITY
  FROM scores s JOIN patient_features f ON f.patient_id = s.patient_id AND f.icu_admit IS NOT NULL LEFT JOIN known ON Id = s.patient_id
),
counts AS (
  SELECT CASE WHEN grouping(GENDER) = 0 THEN 'GENDER' WHEN grouping(RACE) = 0 THEN 'RACE'
      WHEN grouping(ETHNICITY) = 0 THEN 'ETHNICITY' ELSE 'all' END AS attribute, coalesce(GENDER, RACE, ETHNICITY, 'all') AS value,
    count(*) AS total_eval, count_if(real_case = 1 AND flag) AS true_positives, count_if(real_case = 1 AND NOT flag) AS false_negatives,
    count_if(real_case = 0 AND flag) AS false_positives, count_if(real_case = 0 AND NOT flag) AS true_negatives
  FROM rated GROUP BY GROUPING SETS ((), (GENDER), (RACE), (ETHNICITY))
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision,
  true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM counts
