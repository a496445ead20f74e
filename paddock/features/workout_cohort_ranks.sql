WITH contestant AS (
    SELECT *, regexp_replace(text, '[^0-9.]', '', 'g') AS digits, coalesce($decimal(digits), -1) AS value
    FROM (
        SELECT race_code, race_code_uma, 1 AS contest, "4f" AS text FROM runner WHERE hill
        UNION ALL SELECT race_code, race_code_uma, 2, "1f" FROM runner WHERE hill
        UNION ALL SELECT race_code, race_code_uma, 3, "6f" FROM runner WHERE wood
        UNION ALL SELECT race_code, race_code_uma, 4, "1f" FROM runner WHERE wood
    )
),
ranked AS (
    SELECT a.race_code_uma, contest, 1 + count(*) FILTER (b.value < a.value) AS place
    FROM contestant a JOIN contestant b USING (race_code, contest) WHERE a.text IS NOT NULL GROUP BY ALL
)
SELECT race_code_uma,
    max(place) FILTER (contest = 1) AS hanro_4f_rank, max(place) FILTER (contest = 2) AS hanro_1f_rank,
    max(place) FILTER (contest = 3) AS wood_6f_rank, max(place) FILTER (contest = 4) AS wood_1f_rank,
    if(hanro_4f_rank = 1, 'はい', NULL) AS shirushi_hanro_4f_flag,
    if(hanro_1f_rank = 1, 'はい', NULL) AS shirushi_hanro_1f_flag,
    if(wood_6f_rank = 1, 'はい', NULL) AS shirushi_wood_6f_flag,
    if(wood_1f_rank = 1, 'はい', NULL) AS shirushi_wood_1f_flag,
    count(*) FILTER (place = 1) AS shirushi_point
FROM race_entries LEFT JOIN ranked USING (race_code_uma) GROUP BY race_code_uma
