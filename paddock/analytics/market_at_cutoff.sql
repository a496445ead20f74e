WITH seen AS (
    SELECT race_code, race_code_uma, max(announced_at) AS quoted_at, arg_max(odds, announced_at) AS odds
    FROM runner JOIN quote ON race_uma_code = race_code_uma
    WHERE announced_at <= off_at - INTERVAL 10 MINUTE GROUP BY ALL
)
SELECT a.* EXCLUDE (race_code), 1 + count(*) FILTER (b.odds < a.odds) AS market_rank,
    sum(1 / b.odds) AS book_total, 1 / a.odds / book_total AS win_chance
FROM seen a JOIN seen b USING (race_code) GROUP BY 1, 2, 3
