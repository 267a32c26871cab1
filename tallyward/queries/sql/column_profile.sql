-- Position, type and missing values of each column of the table named profiled.
SELECT column_name, (row_number() OVER ())::INT AS ordinal, unnest(figures)
FROM (
    UNPIVOT (
        SELECT {
            'data_type': typeof(min(COLUMNS(*))).lower().replace('varchar', 'string')
                .replace('integer', 'int'),
            'row_count': count(*),
            'null_count': count(
                CASE WHEN COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) || COLUMNS(*) ILIKE 'DOUBLE%nan'
                    THEN 1 END
            )
        }
        FROM profiled
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
