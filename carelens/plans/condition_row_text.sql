-- Each condition line's summary text: code, a space, description.
SELECT seq, PATIENT AS patient_id, coalesce(CODE, '') || ' ' || coalesce(DESCRIPTION, '') AS cond_text FROM conditions
