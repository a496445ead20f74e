WITH sizes AS (
    SELECT count(*) FILTER (run = 1) AS everything, count(*) FILTER (run = 2) AS delta,
        count(DISTINCT race_code_jvd) AS keys
    FROM $query(exports/delivered_races)
)
SELECT attempt, rows_written, (rows_written + 999) // 1000 AS files_written, state_rows FROM (
    SELECT unnest(range(1, 5)) AS attempt, unnest([everything, least(delta, 1000), delta, 0]) AS rows_written,
        unnest([everything, everything, keys, keys]) AS state_rows
    FROM sizes
)
