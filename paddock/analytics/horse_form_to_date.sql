WITH career AS (
    SELECT a.race_code_uma, min(a.race_day - b.race_day) AS days,
        coalesce(list(b.finish ORDER BY b.race_day DESC, b.race_code_uma DESC) FILTER (b.finish > 0), []) AS finishes
    FROM runner a LEFT JOIN finisher b ON a.horse = b.horse AND b.race_day < a.race_day
    WHERE a.horse IS NOT NULL AND a.race_day IS NOT NULL GROUP BY ALL
)
SELECT race_code_uma, len(finishes) AS starts, len([f FOR f IN finishes IF f = 1]) AS wins,
    len([f FOR f IN finishes IF f <= 3]) AS top3, coalesce(array_to_string(finishes[:5], '-'), '') AS last_five,
    coalesce(list_position(finishes, 1) - 1, len(finishes)) AS starts_since_win, days AS days_since_run
FROM career
