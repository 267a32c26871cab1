WITH figures AS (
    SELECT year,
        unnest(['appointments', 'revenue', 'attendance_pct', 'avg_satisfaction', 'avg_wait_days'])
            AS metric,
        unnest([
            count(*), coalesce(sum(revenue), 0),
            100 * count(*) FILTER (attended) / nullif(count(attended), 0),
            avg(satisfaction_score), avg(wait_time_days)
        ]) AS value
    FROM clinic_data
    GROUP BY year
)
SELECT latest.metric, latest.year AS current_year, latest.value AS current_value,
    if(earlier.year IS NULL, 0, earlier.value) AS previous_value,
    CASE
        WHEN previous_value > 0 THEN current_value - previous_value
        WHEN latest.metric IN ('appointments', 'revenue') THEN 0
    END AS delta,
    CASE sign(current_value - previous_value) * if(latest.metric = 'avg_wait_days', -1, 1)
        WHEN 0 THEN 'flat' WHEN 1 THEN 'improved' WHEN -1 THEN 'worsened'
    END AS direction
FROM figures AS latest
LEFT JOIN figures AS earlier ON earlier.metric = latest.metric AND earlier.year = latest.year - 1
WHERE latest.year = (SELECT max(year) FROM clinic_data)
