SELECT avg(satisfaction_score) AS avg_satisfaction,
    CASE
        WHEN avg_satisfaction < 3 THEN 'red'
        WHEN avg_satisfaction < 4 THEN 'yellow'
        WHEN avg_satisfaction >= 4 THEN 'green'
    END AS gauge_zone
FROM clinic_data
