SELECT 'year' AS dimension, year::VARCHAR AS option_value,
    (row_number() OVER (ORDER BY year))::INT AS sort_order
FROM (SELECT DISTINCT year FROM clinic_data WHERE year IS NOT NULL)
UNION ALL
SELECT 'city' AS dimension, city AS option_value,
    (row_number() OVER (ORDER BY city))::INT AS sort_order
FROM (SELECT DISTINCT city FROM clinic_data WHERE city IS NOT NULL)
UNION ALL
SELECT 'department' AS dimension, department AS option_value,
    (row_number() OVER (ORDER BY department))::INT AS sort_order
FROM (SELECT DISTINCT department FROM clinic_data WHERE department IS NOT NULL)
