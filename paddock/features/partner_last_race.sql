SELECT DISTINCT ON (a.race_code_uma) a.race_code_uma,
    a.partner_name AS chokyo_awase_uma_bamei,
    b.race_code_uma AS chokyo_awase_uma_race_code_uma,
    b.race_code AS chokyo_awase_uma_race_code,
    b.class_label AS chokyo_awase_uma_class,
    ['格下', '同格', '格上'][2 + sign(b.class_level - coalesce(a.class_level, 0))] AS chokyo_awase_uma_kaku_kubun,
    if(chokyo_awase_uma_kaku_kubun = '格上' AND contains(a.chokyo_awase, '先着'), '先着', NULL)
        AS chokyo_awase_uma_kakuue_win_flag
FROM runner a LEFT JOIN runner b ON b.bamei = a.partner_name AND b.kaisai_nengappi < a.kaisai_nengappi
WHERE a.partner_name IS NOT NULL
ORDER BY b.kaisai_nengappi DESC, b.race_code_uma DESC
