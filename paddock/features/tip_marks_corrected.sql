WITH contestant AS (
    SELECT *, regexp_replace(text, '[^0-9.]', '', 'g') AS digits, $decimal(digits) AS value
    FROM (
        SELECT race_code, race_code_uma, 1 AS contest, "5f" AS text FROM runner WHERE hill
        UNION ALL SELECT race_code, race_code_uma, 2, "1f" FROM runner WHERE hill
        UNION ALL SELECT race_code, race_code_uma, 3, "6f" FROM runner WHERE wood
        UNION ALL SELECT race_code, race_code_uma, 4, "1f" FROM runner WHERE wood
    )
),
winner AS (FROM contestant QUALIFY value = min(value) OVER (PARTITION BY race_code, contest)),
points AS (
    SELECT race_code_uma, count(contest) AS shirushi_point
    FROM race_entries LEFT JOIN winner USING (race_code_uma) GROUP BY ALL
)
FROM $query(features/marks_from_points)
