WITH series AS (SELECT race_uma_code, list(odds ORDER BY announced_at) AS o FROM quote GROUP BY ALL)
SELECT race_uma_code, len(o) AS quotes, o[1] AS first_odds, o[-1] AS last_odds,
    list_min(o) AS low_odds, list_max(o) AS high_odds,
    len([i FOR i IN range(1, len(o)) IF o[i + 1] < o[i]]) AS falls,
    len([i FOR i IN range(1, len(o)) IF o[i + 1] > o[i]]) AS rises,
    list_min([o[i + 1] / o[i] FOR i IN range(1, len(o))]) AS sharpest_ratio,
    if($decimal(tansho_odds) >= 10, $decimal(tansho_odds) / 10 / o[1], NULL) AS final_ratio
FROM series LEFT JOIN runner_results ON race_uma_code = race_code_uma
