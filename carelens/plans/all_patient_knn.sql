-- Ten nearest usable vectors of every patient id, itself and repeated rows included.
WITH valid AS (
  SELECT patient_id, note, CAST(embedding AS DOUBLE[]) AS v
  FROM patient_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 384
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
q AS (SELECT patient_id, any_value(v) AS v FROM valid GROUP BY patient_id),
knn AS (
  SELECT patient_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
    SELECT q.patient_id, b.patient_id AS neighbor_id, greatest(0.0, least(2.0, 1.0 - list_dot_product(q.v, b.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(b.v, b.v))))) AS distance,
      row_number() OVER (PARTITION BY q.patient_id ORDER BY round(greatest(0.0, least(2.0, 1.0 - list_dot_product(q.v, b.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(b.v, b.v))))), 12), b.patient_id) AS rank
    FROM q q CROSS JOIN valid b 
  ) t WHERE rank <= 10
)
SELECT patient_id, rank, neighbor_id, distance FROM knn
