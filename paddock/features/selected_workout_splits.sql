-- s[N] is the time over the last N furlongs.
WITH aligned AS (
    SELECT *, CASE WHEN pool THEN [] WHEN hill THEN [r1, r3, r4, r5]
        ELSE [r1, r3 - (r4 - r3), r3, r4, r5, r6, r7, r8] END AS s
    FROM runner
)
SELECT race_code_uma, repeats AS chokyo_hanro_pool_kaisu_int,
    s[8] AS chokyo_8f_float, s[7] AS chokyo_7f_float, r6 AS chokyo_6f_float, s[5] AS chokyo_5f_float,
    s[4] AS chokyo_4f_float, s[3] AS chokyo_3f_float, round(s[2], 1) AS chokyo_2f_float, s[1] AS chokyo_1f_float,
    round(s[8] - s[7], 1) AS chokyo_lap_8f, round(s[7] - s[6], 1) AS chokyo_lap_7f,
    round(s[6] - s[5], 1) AS chokyo_lap_6f, round(s[5] - s[4], 1) AS chokyo_lap_5f,
    round(s[4] - s[3], 1) AS chokyo_lap_4f, round(s[3] - s[2], 1) AS chokyo_lap_3f,
    round(s[2] - s[1], 1) AS chokyo_lap_2f
FROM aligned
