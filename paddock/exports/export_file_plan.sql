WITH planned (table_name, key) AS (FROM $query(exports/deliverable_keys)),
file AS (
    SELECT table_name, file_number, count(*) AS row_count, min(key) AS first_key, max(key) AS last_key
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY key) + 999) // 1000 AS file_number
        FROM planned
    )
    GROUP BY ALL
)
SELECT *, if(
    table_name = 'race_uma_details',
    printf('%s_%s_%s_part%03d.csv', table_name, first_key[:8], last_key[:8], file_number),
    printf('%s_%s_%s%s.csv', table_name, min(first_key[:8]) OVER run, max(last_key[:8]) OVER run,
        if(count(*) OVER run > 1, printf('_part%03d', file_number), ''))
) AS file_name
FROM file WINDOW run AS (PARTITION BY table_name)
