WITH spellings AS (
    SELECT column_name, variant, count(*) AS row_count,
        lower(regexp_replace(variant, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS label
    FROM (
        UNPIVOT clinic_raw
        ON department, appointment_type, patient_gender, city, payment_status, referral_source
        INTO NAME column_name VALUE variant
    )
    GROUP BY 1, 2
)
SELECT column_name, variant,
    first(variant) OVER (PARTITION BY column_name, label ORDER BY row_count DESC, variant)
        AS usual_spelling,
    row_count
FROM spellings
WHERE label <> ''
QUALIFY variant <> usual_spelling
