WITH parts AS (
    SELECT *, soha_time[1:1] AS m, soha_time[2:3] AS ss, soha_time[4:4] AS t,
        MAP {'0': 'ハナ', '1': 'アタマ', '2': 'クビ', '3': '1/2', '4': '1/4', '5': '3/4', '7': '大差', '8': '同着'}
            [chakusa_code2] AS word,
        list_value(*COLUMNS('corner._juni')) AS corners,
        [if($integer(place) IS NULL, place, right('0' || place[:2], 2)) FOR place IN corners] AS padded
    FROM runner_results
)
SELECT race_code_uma,
    60 * $decimal(m) + $decimal(ss) + $decimal(t) / 10 AS soha_time_float,
    format('{}分{}.{}秒', m, ss, t) AS soha_time_label,
    if(chakusa_code1 != ' ', $integer(chakusa_code1) || concat('馬身', word), word) AS chakusa_label,
    $decimal(time_sa) / 10 AS time_sa_float,
    $decimal(zenhan_3f) / 10 AS zenhan_3f_float,
    $decimal(kohan_3f) / 10 AS kohan_3f_float,
    $integer(record_shisu) AS record_shisu_num,
    $integer(zogen_sa) AS zogen_sa_num,
    $integer(nyusen_juni) AS nyusen_juni_num,
    $integer(kakutei_chakujun) AS kakutei_chakujun_num,
    padded[1] AS corner1_juni_label, padded[2] AS corner2_juni_label,
    padded[3] AS corner3_juni_label, padded[4] AS corner4_juni_label,
    if(record_flag = '1', 'はい', 'いいえ') AS record_flag_label,
    MAP {'1': '落馬', '2': '失格', '3': '中止', '4': '取消', '5': '除外', '6': '降着', '7': '繰上げ'}
        [ijo_kubun_code1] AS ijo_kubun_code1_label,
    MAP {'01': '出走取消', '02': '出走除外', '03': '競走除外', '04': '競走中止', '05': '放馬', '06': '発走除外'}
        [ijo_kubun_code2] AS ijo_kubun_code2_label,
    MAP {'1': '最内', '2': '内', '3': '中', '4': '外', '5': '大外'}[corner4_ichidori] AS corner4_ichidori_label
FROM parts
