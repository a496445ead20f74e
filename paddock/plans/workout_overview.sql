SELECT race_code_uma_chokyodatakubun, race_code_uma_jvd, chokyo_data_kubun, chokyo_flag_label, chokyo_nengappi_date,
    chokyo_course_kubun, hanro_pool_kaisu, COLUMNS('_float$'),
    chokyo_ichidori_label, chokyo_ashiiro_label, chokyo_yajirushi_label, modified
FROM $query(plans/workout_table)
