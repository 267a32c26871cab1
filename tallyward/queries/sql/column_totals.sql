-- Control totals of each column of the table named report.
SELECT column_name, unnest(figures)
FROM (
    UNPIVOT (
        SELECT {
            'row_count': count(*),
            'filled_count': count(COLUMNS(*)),
            'total': sum(
                CASE WHEN typeof(COLUMNS(*)) <> 'VARCHAR'
                    THEN try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) END
            )
        }
        FROM report
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
