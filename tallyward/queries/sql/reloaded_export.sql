SELECT * REPLACE (
    attended = 'Yes' AS attended,
    date_fixed_flag = 'Yes' AS date_fixed_flag,
    is_weekend = 'Yes' AS is_weekend
)
FROM {{bi_flat_export}}
