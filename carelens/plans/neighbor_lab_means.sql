-- Mean labs of each patient's ten nearest vectors and the number of neighbour rows.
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
)
SELECT k.patient_id, avg(l.WBC) AS neighbor_WBC_avg, avg(l.Hemoglobin) AS neighbor_Hb_avg,
       avg(l.Creatinine) AS neighbor_Creatinine_avg, count(*) AS neighbor_count
FROM knn k LEFT JOIN labs l ON l.patient_id = k.neighbor_id
GROUP BY k.patient_id
