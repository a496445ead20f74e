SELECT race_code_uma, race_code_uma_jvd, hasso_date, nichiji, ketto1_f_bamei, ketto5_mf_bamei, comment_next,
    chokyo_kijosha, bataiju_zensou, chokyo_awase_uma_race_code_uma, yosou_tansho_odds_float,
    sokuhou_tansho_odds_float, kakutei_chakujun_num, shirushi_shirushi_label
FROM $query(plans/runner_table)
