-- Consecutive entries with one trainer have the same difference between their two row numbers.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY horse ORDER BY race_day, race_code_uma) AS n,
        row_number() OVER (PARTITION BY horse, chokyoshi_code ORDER BY race_day, race_code_uma) AS m
    FROM runner WHERE horse IS NOT NULL AND race_day IS NOT NULL AND chokyoshi_code IS NOT NULL
)
SELECT ketto_toroku_bango, row_number() OVER career AS stint, chokyoshi_code, min(race_day) AS valid_from,
    lead(min(race_day)) OVER career AS valid_to, count(*) AS entries, count(*) FILTER (finish = 1) AS wins
FROM placed GROUP BY ketto_toroku_bango, chokyoshi_code, n - m
WINDOW career AS (PARTITION BY ketto_toroku_bango ORDER BY min(n))
