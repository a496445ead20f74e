SELECT race_code_uma, lag(race_code_uma) OVER career AS previous_key,
    lag(bataiju) OVER career AS bataiju_zensou, lag(distance) OVER career AS kyori_zensou
FROM runner WINDOW career AS (PARTITION BY horse ORDER BY post_time NULLS FIRST, race_code_uma)
