WITH mention AS (
    SELECT w.*, horse, race_day AS reported_on,
        (w.workout_date, coalesce(w.basho, ''), coalesce(w.course, '')) AS identity
    FROM workout w JOIN runner USING (race_code_uma)
)
SELECT e.race_code_uma, count(DISTINCT identity) AS workouts,
    count(DISTINCT identity) FILTER (m.hill) AS hill_workouts, count(DISTINCT identity) FILTER (m.wood) AS wood_workouts,
    min(m.r5) FILTER (m.hill AND m.r5 > 0) AS best_hill_4f, min(m.r1) FILTER (m.wood AND m.r1 > 0) AS best_wood_1f,
    min(e.race_day - m.workout_date) AS days_since_workout
FROM runner e LEFT JOIN mention m ON e.horse = m.horse AND reported_on <= e.race_day
    AND m.workout_date < e.race_day AND m.workout_date >= e.race_day - 28
WHERE e.horse IS NOT NULL AND e.race_day IS NOT NULL GROUP BY ALL
