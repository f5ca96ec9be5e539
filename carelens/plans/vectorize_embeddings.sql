-- The uploaded embeddings as (patient_id, note, embedding of doubles), every row kept.
SELECT patient_id, note, CAST(embedding AS DOUBLE[]) AS embedding FROM patient_embeddings
