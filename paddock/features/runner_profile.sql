SELECT race_code_uma, race_code_uma_jvd,
    $integer(umaban) AS umaban_num,
    $integer(barei) AS barei_num,
    $integer(chokyo_honsu_course) AS chokyo_honsu_course_num,
    $integer(chokyo_honsu_hanro) AS chokyo_honsu_hanro_num,
    $integer(chokyo_honsu_pool) AS chokyo_honsu_pool_num,
    $decimal(rating) / 10 AS rating_float,
    $decimal(futan_juryo) / 10 AS futan_juryo_float,
    $decimal(speed_shisu1) / 10 AS speed_sisu_last_1_float,
    $decimal(speed_shisu2) / 10 AS speed_sisu_last_2_float,
    $decimal(speed_shisu3) / 10 AS speed_sisu_last_3_float,
    $decimal(speed_shisu4) / 10 AS speed_sisu_last_4_float,
    $decimal(speed_shisu5) / 10 AS speed_sisu_last_5_float,
    if(blinker_shiyo_kubun = '1', 'はい', 'いいえ') AS blinker_shiyo_kubun_label,
    if(kishu_norikawari_kubun = '1', 'はい', 'いいえ') AS kishu_norikawari_kubun_label,
    MAP {'0': '牡', '1': '牝', '2': 'せん'}[seibetsu_code] AS seibetsu_code_label,
    MAP {'1': '西', '2': '東', '3': '招待'}[kishu_tozai_shozoku_code] AS kishu_tozai_shozoku_code_label,
    MAP {'1': '1kg減', '2': '2kg減', '3': '3kg減', '4': '4kg減', '5': '女性2kg減'}[kishu_minarai_code]
        AS kishu_minarai_code_label,
    MAP {'001': '栗東', '002': '美浦南', '003': '美浦北'}[kishu_shozokubasho_code] AS kishu_shozokubasho_code_label,
    MAP {'001': '栗東', '002': '美浦南', '003': '美浦北'}[chokyoshi_shozokubasho_code]
        AS chokyoshi_shozokubasho_code_label,
    MAP {'1': '栗東', '2': '美浦南', '3': '美浦北'}[chokyoshi_tracen_kubun] AS chokyoshi_tracen_kubun_label,
    ketto1_f_bamei, ketto2_m_bamei, ketto5_mf_bamei
FROM runner LEFT JOIN pedigrees USING (ketto_toroku_bango)
