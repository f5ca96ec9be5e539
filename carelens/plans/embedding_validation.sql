-- Rows whose vector cannot take part in cosine search, with the first failing reason.
SELECT patient_id, reason, n_dims FROM (
  SELECT patient_id,
    CASE WHEN embedding IS NULL THEN 'null'
         WHEN len(embedding) <> 384 THEN 'length'
         WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'nonfinite'
         WHEN NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) THEN 'zero'
    END AS reason,
    CAST(len(embedding) AS INTEGER) AS n_dims
  FROM patient_embeddings
) t WHERE reason IS NOT NULL
