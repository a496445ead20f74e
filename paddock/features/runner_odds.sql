SELECT race_code_uma, forecast_rank AS yosou_tansho_ninkijun_num, forecast_price AS yosou_tansho_odds_float,
    popularity AS sokuhou_tansho_ninkijun_num, odds AS sokuhou_tansho_odds_float,
    strftime((announced_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR, '%H:%M') AS sokuhou_happyo_tsukihi_jifun,
    regexp_replace(tansho_ninkijun, '^3[45]$', '00') AS kakutei_tansho_ninkijun,
    $integer(kakutei_tansho_ninkijun) AS kakutei_tansho_ninkijun_num,
    final_odds AS kakutei_tansho_odds_float
FROM runner LEFT JOIN $query(streaming/latest_odds) ON race_uma_code = race_code_uma
