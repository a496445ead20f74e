WITH compared AS (
    SELECT *, distance - lag(distance) OVER career AS metres, lag(surface) OVER career || surface AS surfaces,
        race_day - lag(race_day) OVER career AS days
    FROM runner WHERE horse IS NOT NULL AND post_time IS NOT NULL
    WINDOW career AS (PARTITION BY horse ORDER BY post_time, race_code_uma)
)
SELECT coalesce(['shorter', 'same', 'longer'][2 + sign(metres)], 'unknown') AS distance_change,
    coalesce(MAP {'芝ダ': 'to_dirt', 'ダ芝': 'to_turf', '芝芝': 'same', 'ダダ': 'same'}[surfaces], 'unknown')
        AS surface_change,
    least((days + 3) // 7, 9) AS rest_weeks,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    avg(matched_win) / 100 AS win_return, avg(matched_place) / 100 AS place_return
FROM compared WHERE finish >= 1 AND days IS NOT NULL GROUP BY ALL
