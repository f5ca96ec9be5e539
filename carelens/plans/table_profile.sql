-- Rows, columns and column names of each input table and whether it has rows.
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'patients') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'patients') AS column_names,
       (SELECT count(*) > 0 FROM patients) AS present
UNION ALL
SELECT 'encounters' AS table_name, (SELECT count(*) FROM encounters) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'encounters') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'encounters') AS column_names,
       (SELECT count(*) > 0 FROM encounters) AS present
UNION ALL
SELECT 'observations' AS table_name, (SELECT count(*) FROM observations) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'observations') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'observations') AS column_names,
       (SELECT count(*) > 0 FROM observations) AS present
UNION ALL
SELECT 'conditions' AS table_name, (SELECT count(*) FROM conditions) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'conditions') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'conditions') AS column_names,
       (SELECT count(*) > 0 FROM conditions) AS present
UNION ALL
SELECT 'patient_embeddings' AS table_name, (SELECT count(*) FROM patient_embeddings) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'patient_embeddings') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'patient_embeddings') AS column_names,
       (SELECT count(*) > 0 FROM patient_embeddings) AS present
UNION ALL
SELECT 'patient_features' AS table_name, (SELECT count(*) FROM patient_features) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'patient_features') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM duckdb_columns() WHERE table_name = 'patient_features') AS column_names,
       (SELECT count(*) > 0 FROM patient_features) AS present
