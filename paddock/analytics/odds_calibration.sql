WITH priced AS (
    SELECT *, 1 / odds / sum(1 / odds) OVER (PARTITION BY odds_source, race_code) AS chance,
        1 + 10 * (rank() OVER (PARTITION BY odds_source ORDER BY odds) - 1) // count(*) OVER (PARTITION BY odds_source)
            AS decile
    FROM (
        SELECT 'forecast' AS odds_source, race_code, finish, forecast_price AS odds FROM finisher
        UNION ALL SELECT 'final', race_code, finish, final_odds FROM finisher
    )
    WHERE odds >= 1
)
SELECT odds_source, decile, count(*) AS starts, count(*) FILTER (finish = 1) AS wins,
    min(odds) AS min_odds, max(odds) AS max_odds, avg(chance) AS implied_rate, wins / starts AS win_rate
FROM priced GROUP BY 1, 2
