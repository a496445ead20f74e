SELECT race_code_uma, race_code_uma_jvd, hasso_date, bamei, kakutei_chakujun_num, kakutei_tansho_odds_float, nichiji,
    bataiju_zensou, keibajo_name, kyori, kyori_kubun, race_tanpyo, kyoso_joken_kubun_label,
    track_code1_dirtsiba_label, babajotai_code_label
FROM $query(plans/finisher_table)
