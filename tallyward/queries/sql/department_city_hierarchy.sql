WITH placed AS (FROM clinic_data WHERE department IS NOT NULL AND city IS NOT NULL)
SELECT 'city' AS node_level, department, city, count(*) AS appointment_count FROM placed
    GROUP BY ALL
UNION ALL
SELECT 'department', department, NULL, count(*) FROM placed GROUP BY ALL
