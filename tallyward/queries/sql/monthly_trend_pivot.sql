WITH cells AS (
    SELECT year, month, count(patient_id) AS appts, coalesce(sum(revenue), 0) AS rev,
        avg(attended::INT) AS att_rate
    FROM clinic_data
    WHERE year IN (2023, 2024)
    GROUP BY ALL
), months AS (
    SELECT month,
        max(appts) FILTER (year = 2023) AS appts_2023,
        max(appts) FILTER (year = 2024) AS appts_2024,
        max(rev) FILTER (year = 2023) AS rev_2023,
        max(rev) FILTER (year = 2024) AS rev_2024,
        max(att_rate) FILTER (year = 2023) AS att_rate_2023,
        max(att_rate) FILTER (year = 2024) AS att_rate_2024
    FROM cells
    GROUP BY month
)
FROM months
UNION ALL
SELECT 'Grand Total', coalesce(sum(COLUMNS('^appts')), 0)::BIGINT,
    coalesce(sum(COLUMNS('^rev')), 0), avg(COLUMNS('^att_rate'))
FROM months
