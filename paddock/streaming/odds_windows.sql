SELECT race_uma_code[:16] AS race_code, to_timestamp(floor(epoch(announced_at) / 600) * 600) AS window_start,
    count(*) AS quotes, count(DISTINCT race_uma_code) AS runners, min(odds) AS low_odds,
    first(race_uma_code ORDER BY odds, race_uma_code) AS favourite, max(announced_at) AS last_quote_at
FROM quote GROUP BY ALL
