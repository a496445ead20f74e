SELECT race_code, race_code_jvd, hasso_date, race_name, kyori, kyori_kubun, keibajo_name,
    toroku_tosu_num, torikeshi_tosu_num, COLUMNS('_label$'), juryo_handicap_flag
FROM $query(plans/race_table)
