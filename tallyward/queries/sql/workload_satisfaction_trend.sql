WITH moments AS (
    SELECT performance_band, count(*) AS therapists,
        count(DISTINCT total_sessions) > 1 AS has_line, count(DISTINCT avg_satisfaction) = 1
            AS is_level,
        avg(total_sessions) AS x, avg(avg_satisfaction) AS y,
        var_pop(total_sessions) AS xx, var_pop(avg_satisfaction) AS yy,
        covar_pop(total_sessions, avg_satisfaction) AS xy
    FROM {{therapist_scorecard}}
    WHERE performance_band IS NOT NULL
    GROUP BY 1
)
SELECT performance_band, therapists,
    CASE WHEN has_line THEN if(is_level, 0, xy / xx) END AS slope,
    y - slope * x AS intercept,
    CASE WHEN has_line THEN if(is_level, 1, xy * xy / (xx * yy)) END AS r_squared
FROM moments
