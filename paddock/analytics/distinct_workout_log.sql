SELECT ketto_toroku_bango, workout_date, coalesce(basho, '') AS basho, coalesce(course, '') AS course,
    count(*) AS mentions, count(*) FILTER (flag = '1') > 0 AS ever_flagged, min(race_code_uma) AS first_entry,
    last(kijosha ORDER BY race_code_uma, slot) AS rider, last(r1 ORDER BY race_code_uma, slot) AS last_furlong,
    workout_date - max(workout_date) OVER (
        PARTITION BY ketto_toroku_bango ORDER BY workout_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS days_since_previous
FROM workout JOIN race_entries USING (race_code_uma)
WHERE workout_date IS NOT NULL AND ketto_toroku_bango IS NOT NULL GROUP BY 1, 2, 3, 4
