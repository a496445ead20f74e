SELECT race_code_uma || s.slot AS race_code_uma_chokyodatakubun, race_code_uma, race_code_uma_jvd, race_code,
    race_code_uma_jvd[:16] AS race_code_jvd, s.slot::VARCHAR AS chokyo_data_kubun, ketto_toroku_bango, bamei,
    data_sakusei_ymd, $date(data_sakusei_ymd) AS data_sakusei_date, created, modified,
    s.* EXCLUDE (race_code_uma, slot)
FROM runner JOIN (
    SELECT race_code_uma, slot, hanro_pool_kaisu,
        COLUMNS('^(flag.*|kijosha|nengappi|basho.*|course|babajotai|[0-9]f.*|ichidori|ashiiro|yajirushi|reigai)$')
            AS 'chokyo_\1',
        workout_date AS chokyo_nengappi_date, if(hill, '坂路', 'コース') AS chokyo_course_kubun,
        lane AS chokyo_ichidori_label, effort AS chokyo_ashiiro_label,
        if(slot = 3 AND yajirushi = '1', NULL, trend[-2]) AS chokyo_yajirushi_label
    FROM (SELECT * REPLACE (if(pool, NULL, "1f") AS "1f") FROM $query(features/slot_times))
    WHERE nengappi != ''
) s USING (race_code_uma)
