WITH reloaded AS {{reloaded_export}}
FROM (WITH clinic_data AS (FROM reloaded) FROM {{report_pack}})
