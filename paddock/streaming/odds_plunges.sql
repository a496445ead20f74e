SELECT race_code_uma, min(announced_at) AS first_plunge_at, arg_min(odds, announced_at) AS odds,
    forecast_price AS forecast_odds,
    max(epoch_us(off_at) - epoch_us(announced_at)) // 60000000 AS minutes_to_post, min(odds) AS low_odds
FROM runner JOIN quote ON race_uma_code = race_code_uma
WHERE announced_at < off_at AND 2 * odds <= forecast_price
GROUP BY ALL
