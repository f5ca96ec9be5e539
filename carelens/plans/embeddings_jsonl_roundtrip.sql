-- The embeddings table as it reads back from JSON lines: same rows, vectors as doubles.
SELECT patient_id, note, icu_admit, CAST(embedding AS DOUBLE[]) AS embedding FROM patient_embeddings
