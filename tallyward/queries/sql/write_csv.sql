SELECT * REPLACE (nullif(patient_id, '') AS patient_id, nullif(comment_text, '') AS comment_text)
FROM feedback
