SELECT race_code_uma,
    coalesce(if(field_size <= 8, NULL, MAP {'1': '内枠', '8': '外枠'}[wakuban]), '中') AS waku_kubun,
    if(number % 2 = 0, 'はい', 'いいえ') AS umaban_even,
    if(eastward, 'はい', 'いいえ') AS ensei_kansai_to_kantou_flag,
    if(westward, 'はい', 'いいえ') AS ensei_kantou_to_kansai_flag,
    if(eastward OR westward, 'はい', 'いいえ') AS ensei_flag,
    plain[1] AS rotation1_label, plain[2] AS rotation2_label, plain[3] AS rotation3_label,
    plain[4] AS rotation4_label, plain[5] AS rotation5_label, plain[6] AS rotation6_label,
    plain[7] AS rotation7_label, plain[8] AS rotation8_label,
    if(rest = 0, '連闘', '中' || rest || '週') AS zensou_kankaku
FROM (
    SELECT *,
        chokyoshi_tracen_kubun = '1' AND keibajo_code IN ('04', '05', '06', '07') AS eastward,
        chokyoshi_tracen_kubun IN ('2', '3') AND keibajo_code IN ('00', '01', '02', '03') AS westward,
        list_value(*COLUMNS('^rotation')) AS weeks,
        [coalesce($integer(placed)::VARCHAR, placed) FOR placed IN weeks] AS plain,
        list_position([placed IS NOT NULL FOR placed IN weeks], true) - 1 AS rest
    FROM runner
)
