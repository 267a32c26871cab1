SELECT therapist_name, crisis_sessions,
    (row_number() OVER (ORDER BY crisis_sessions DESC, therapist_name))::INT AS place,
    place = 1 AS is_top
FROM {{therapist_scorecard}}
QUALIFY place <= 10
