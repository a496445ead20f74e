-- The rows that the memo model scores, without their score.
SELECT e.race_code_uma, memo_key, finish <= 3 AS top3
FROM (
    SELECT *, lag(race_code_uma) OVER (PARTITION BY horse ORDER BY race_day, race_code_uma) AS memo_key
    FROM runner WHERE horse IS NOT NULL AND race_day IS NOT NULL
) e
JOIN runner_comments c ON c.race_code_uma = memo_key
WHERE finish >= 1 AND comment_next != '' AND race_day >= '2024-01-01'
