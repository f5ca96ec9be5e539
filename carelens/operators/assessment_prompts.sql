-- The three assessment prompts per embedded patient from its note and the stored lab text.
WITH n AS (SELECT DISTINCT patient_id, note FROM patient_embeddings)
SELECT n.patient_id,
  'Based on these notes and labs, does this patient need ICU? Answer true or false. Notes: ' || n.note
    || ' Labs: WBC=' || f.WBC || ', Hemoglobin=' || f.Hemoglobin || ', Creatinine=' || f.Creatinine AS prompt_bool,
  'Predict ICU-risk score 0.0-1.0. Notes: ' || n.note || '. Labs: WBC=' || f.WBC || ', Creatinine=' || f.Creatinine AS prompt_double,
  'Summarize patient notes and recommend next steps. Notes: ' || n.note
    || '. Labs: WBC=' || f.WBC || ', Hemoglobin=' || f.Hemoglobin || ', Creatinine=' || f.Creatinine AS prompt_text
FROM n LEFT JOIN patient_features f ON f.patient_id = n.patient_id
