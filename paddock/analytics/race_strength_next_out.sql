WITH followed AS (
    SELECT DISTINCT ON (a.race_code_uma) a.race_code, a.finish, b.finish AS next_finish
    FROM finisher a LEFT JOIN finisher b ON a.horse = b.horse AND b.race_day > a.race_day
    WHERE a.horse IS NOT NULL AND a.race_day IS NOT NULL ORDER BY b.race_day, b.race_code_uma
)
SELECT race_code, count(*) AS finishers, count(next_finish) AS ran_again,
    count(*) FILTER (next_finish = 1) AS next_wins, count(*) FILTER (next_finish <= 3) AS next_top3,
    count(*) FILTER (next_finish < finish) AS improved, avg(next_finish) AS mean_next_finish
FROM followed GROUP BY ALL
