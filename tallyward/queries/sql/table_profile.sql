SELECT 'clinic_raw' AS table_name, *
FROM (WITH profiled AS (FROM clinic_raw) FROM {{column_profile}})
UNION ALL
SELECT 'clinic_data' AS table_name, *
FROM (WITH profiled AS (FROM clinic_data) FROM {{column_profile}})
