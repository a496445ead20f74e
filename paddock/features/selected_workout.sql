SELECT race_code_uma, slot, kijosha AS chokyo_kijosha, rider_kind AS chokyo_kijosha_kubun,
    if(jockey_rode, 'はい', 'いいえ') AS chokyo_kijosha_equal_kishumei_flag,
    workout_date AS chokyo_nengappi_date,
    strftime(workout_date, '%Y年%m月%d日(') || '日月火水木金土'[dayofweek(workout_date) + 1] || ')'
        AS chokyo_nengappi_label,
    coalesce(course_kind, 'コース') AS chokyo_course_kubun,
    concat(basho, course) AS chokyo_basho_course_label,
    coalesce(lane, ichidori) AS chokyo_ichidori_label,
    coalesce(effort, ashiiro) AS chokyo_ashiiro_label,
    trend AS chokyo_yajirushi_label
FROM runner
