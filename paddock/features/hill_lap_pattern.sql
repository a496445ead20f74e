WITH lap AS (
    SELECT race_code_uma, unnest([false, true]) AS rounded,
        unnest([r1, round(r1, 1)]) AS a, unnest([r3 - r1, round(r3 - r1, 1)]) AS b
    FROM runner WHERE hill AND regexp_matches(basho, '栗東|美南')
),
classed AS (
    SELECT *, CASE
        WHEN a < 12 AND a <= b THEN 'A3:終い1F11秒台の加速ラップ'
        WHEN b < 12 AND a > b THEN 'B3:2F11秒台減速ラップ'
        WHEN round(a, 1) = round(b, 1) AND a < 13 THEN 'C1:2F1F同タイム'
        WHEN floor(a) = 12 AND floor(b) = 12
            THEN if(a <= b, 'A2:終い2F各12秒台の加速ラップ', 'B2:終い2F各12秒台の減速ラップ')
        WHEN floor(a) = 12 AND b >= 13 THEN 'A1:終い1Fのみ12秒台の加速ラップ'
        WHEN floor(b) = 12 AND a >= 13 THEN 'B1:2Fのみ12秒台の減速ラップ' END AS pattern
    FROM lap
)
SELECT race_code_uma, max(pattern) FILTER (NOT rounded) AS chokyo_lap_group,
    max(pattern) FILTER (rounded) AS rounded_group
FROM classed GROUP BY ALL
