SELECT race_code, race_code_jvd, post_time AS hasso_date, kaisai_kaiji AS kaiji, kaisai_nichiji AS nichiji,
    race_num AS race_bango, $integer(race_num) AS race_bango_num,
    keibajo_code, venue_codes[keibajo_code] AS keibajo_code_jvd, venue_names[keibajo_code] AS keibajo_name,
    distance AS kyori, distance_band AS kyori_kubun,
    $integer(toroku_tosu) AS toroku_tosu_num, $integer(torikeshi_tosu) AS torikeshi_tosu_num,
    kyosomei_15moji, kyosomei_7moji, race_tanpyo, bettei_barei_handicap_detail,
    chuo_chiho_kubun, grade_code, jpn_flag, bettei_barei_handicap_summary_code, kyoso_joken_age_limit,
    kyoso_joken_kubun, heichi_shogai_kubun, course_kubun, track_code1_dirtsiba, track_code2_lrs, track_code3_inout,
    tenko_code, babajotai_code, card.pace AS pace_yosou, race_results.pace AS pace_kekka,
    MAP {'0': '中央', '1': '南関東', '2': 'その他の公営', '3': '道営', '4': '外国'}[chuo_chiho_kubun]
        AS chuo_chiho_kubun_label,
    MAP {'0': 'GⅠ', '1': 'GⅡ', '2': 'GⅢ', '3': 'JGⅠ', '4': 'JGⅡ', '5': 'JGⅢ'}[grade_code] AS grade_code_label,
    if(grade_code IS NULL, 'それ以外の重賞(Jpn)', '国際格付けレース(G)') AS jpn_flag_label,
    MAP {'00': '別定', '01': '馬齢', '02': 'ハンデ', '03': '定量', '90': '規定(道営のみ)'}
        [bettei_barei_handicap_summary_code] AS bettei_barei_handicap_summary_code_label,
    MAP {'0': '2歳', '1': '3歳', '2': '4歳', '3': '3,4,5歳', '4': '4,5,6歳', '5': '3歳以上', '6': '4歳以上',
         '7': '3,4歳', '8': '4,5歳'}[kyoso_joken_age_limit] AS kyoso_joken_age_limit_label,
    class_label AS kyoso_joken_kubun_label,
    MAP {'0': '平地', '1': '障害'}[heichi_shogai_kubun] AS heichi_shogai_kubun_label,
    MAP {'0': 'A', '1': 'B', '2': 'C', '3': 'D', '4': 'A1', '5': 'A2', '6': 'E'}[course_kubun] AS course_kubun_label,
    MAP {'0': 'ダ', '1': '芝'}[track_code1_dirtsiba] AS track_code1_dirtsiba_label,
    MAP {'0': '右', '1': '左', '2': '直線'}[track_code2_lrs] AS track_code2_lrs_label,
    MAP {'0': '内', '1': '外', '2': '外→内', '3': 'タスキ', '4': '大障害', '5': '内２週', '6': '内→外'}
        [track_code3_inout] AS track_code3_inout_label,
    MAP {'0': '晴', '1': '曇', '2': '雨', '3': '小雨', '4': '雪', '5': '風', '6': '小雪'}[tenko_code] AS tenko_code_label,
    MAP {'0': '良', '1': '稍', '2': '重', '3': '不良'}[babajotai_code] AS babajotai_code_label,
    paces[card.pace] AS pace_yosou_label, paces[race_results.pace] AS pace_kekka_label,
    if(bettei_barei_handicap_summary_code IN ('00', '01'), 'はい', 'いいえ') AS juryo_handicap_flag,
    if(class_level = 5, kyosomei_15moji || concat('(' || grade_code_label || ')'),
        concat(nullif(heichi_shogai_kubun_label, '平地'), kyoso_joken_age_limit_label, class_label)) AS race_name,
    shape.* EXCLUDE (race_code)
FROM labels, card LEFT JOIN race_results USING (race_code)
JOIN $query(features/course_shape_flags) shape USING (race_code)
