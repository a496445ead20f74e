SELECT race_code_uma, partner_name AS chokyo_awase_uma_bamei,
    try_cast(regexp_extract(chokyo_awase, 'に([0-9]+[.][0-9]+)秒', 1) AS DOUBLE) AS chokyo_awase_time_sa_float,
    CASE WHEN regexp_matches(chokyo_awase, '同入|内併走|外併走') THEN '併せ同入'
        WHEN contains(chokyo_awase, '遅れ') THEN '併せ遅れ'
        WHEN contains(chokyo_awase, '先着') THEN '併せ先着' ELSE '単走' END AS chokyo_awase_kubun,
    if(contains(chokyo_awase, '先着') AND $integer(ichidori) IN (6, 7, 8, 9), 'はい', NULL)
        AS chokyo_ichidori_furi_win_flag,
    MAP {'1': '調教2の併せ', '2': '調教3の併せ'}[chokyo_awase_flag] AS chokyo_awase_flag_label
FROM runner
