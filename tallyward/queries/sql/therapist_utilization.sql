SELECT *, attended_minutes / nullif(booked_minutes, 0) AS utilization,
    sum(attended_minutes) OVER recent / nullif(sum(booked_minutes) OVER recent, 0) AS utilization_4w
FROM (
    SELECT therapist_id, date_trunc('week', appointment_date)::DATE AS week_start, count(*)
        AS sessions,
        coalesce(sum(session_duration_mins), 0)::BIGINT AS booked_minutes,
        coalesce(sum(session_duration_mins) FILTER (attended), 0)::BIGINT AS attended_minutes
    FROM clinic_data
    WHERE therapist_id IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY therapist_id ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
