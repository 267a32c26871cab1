-- Exact control totals of each column of the table named exported, with empty text as null.
SELECT column_name, unnest(figures)
FROM (
    UNPIVOT (
        SELECT {
            'row_count': count(*),
            'filled_count': count(nullif(COLUMNS(*)::VARCHAR, '')),
            'total': sum(
                CASE
                    WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN nullif(length(COLUMNS(*)::VARCHAR), 0)
                    ELSE try_cast(COLUMNS(*)::VARCHAR AS DECIMAL(18, 2))
                END
            )::DECIMAL(30, 2)
        }
        FROM exported
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
