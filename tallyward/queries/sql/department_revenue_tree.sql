WITH departments AS (
    SELECT false AS is_root, department AS label, coalesce(sum(revenue), 0) AS revenue,
        100 * count(*) FILTER (attended) / nullif(count(attended), 0) AS attendance_pct
    FROM clinic_data
    WHERE department IS NOT NULL
    GROUP BY department
)
FROM departments
UNION ALL
SELECT true, 'Departments', coalesce(sum(revenue), 0),
    sum(revenue * attendance_pct) / nullif(sum(revenue) FILTER (attendance_pct IS NOT NULL), 0)
FROM departments
