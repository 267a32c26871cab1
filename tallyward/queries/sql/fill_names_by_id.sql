SELECT * REPLACE (
    coalesce(
        therapist_name,
        max(therapist_name) FILTER (therapist_id IS NOT NULL) OVER (PARTITION BY therapist_id)
    ) AS therapist_name
)
FROM clinic_raw
