WITH carried AS (
    SELECT race_code_uma, race_code, race_code_uma_jvd[:16] AS race_code_jvd,
        race_code_uma_jvd[9:10] AS keibajo_code_jvd, keibajo_code, post_time AS hasso_date,
        kaisai_kaiji AS kaiji, kaisai_kaiji AS nichiji, race_num AS race_bango, $integer(race_num) AS race_bango_num,
        wakuban, umaban, bamei, rating, seibetsu_code, barei, futan_juryo, blinker_shiyo_kubun, kyuyo_riyu,
        ketto_toroku_bango, COLUMNS('^(banushi|kishu|chokyoshi|chokyo_|rotation)|_hanshoku_'),
        COLUMNS('speed_shisu(.)') AS 'speed_sisu_last_\1',
        COLUMNS('^(flag|nengappi|basho|course|babajotai|6f|1f|ichidori|ashiiro|yajirushi|reigai)$') AS 'chokyo_\1',
        if(slot IS NULL, 'いいえ', 'はい') AS chokyo_flag_label,
        if(hill OR pool, NULL, COLUMNS('^([875]f)$')) AS 'chokyo_\1',
        if(pool, NULL, if(hill, "5f", "4f")) AS chokyo_4f,
        if(pool, NULL, if(hill, "4f", "3f")) AS chokyo_3f,
        $integer(tansho_ninkijun) AS tansho_ninkijun_num,
        final_odds AS tansho_odds_float, tansho_odds AS kakutei_tansho_odds,
        $integer(chakusa_code1) AS chakusa_code1_num,
        MAP {'0': 'ハナ', '1': 'アタマ', '2': 'クビ', '3': '1/2', '4': '1/4', '5': '3/4', '7': '大差', '8': '同着'}
            [chakusa_code2] AS chakusa_code2_label
    FROM runner LEFT JOIN pedigrees USING (ketto_toroku_bango)
),
slot_text AS (
    SELECT race_code_uma, slot, flag, flag_label, kijosha, nengappi, basho, course, basho_course_label, babajotai,
        COLUMNS('^.f$'), ichidori, ashiiro, yajirushi, reigai
    FROM $query(features/slot_times)
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^chokyo._(slot|race_code_uma)|^(previous_key|slot)$'))
FROM carried
JOIN (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo1_\0' FROM slot_text WHERE slot = 1) USING (race_code_uma)
JOIN (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo2_\0' FROM slot_text WHERE slot = 2) USING (race_code_uma)
JOIN (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo3_\0' FROM slot_text WHERE slot = 3) USING (race_code_uma)
LEFT JOIN runner_results USING (race_code_uma)
LEFT JOIN runner_comments USING (race_code_uma)
JOIN $query(features/runner_profile) USING (race_code_uma)
JOIN $query(features/draw_travel_layoff) USING (race_code_uma)
JOIN $query(features/previous_start) USING (race_code_uma)
JOIN $query(features/runner_odds) USING (race_code_uma)
JOIN $query(features/listed_payouts) USING (race_code_uma)
JOIN $query(features/selected_workout) USING (race_code_uma)
JOIN $query(features/selected_workout_splits) USING (race_code_uma)
JOIN $query(features/workout_standards_and_bands) USING (race_code_uma)
JOIN $query(features/wide_workout_slots) USING (race_code_uma)
JOIN $query(features/partner_note_outcome) USING (race_code_uma)
JOIN $query(features/tip_marks) USING (race_code_uma)
JOIN (SELECT race_code_uma, COLUMNS('_flag$') FROM $query(features/workout_cohort_ranks)) USING (race_code_uma)
LEFT JOIN (SELECT * EXCLUDE (rounded_group) FROM $query(features/hill_lap_pattern)) USING (race_code_uma)
LEFT JOIN (SELECT * EXCLUDE (chokyo_awase_uma_bamei) FROM $query(features/partner_last_race)) USING (race_code_uma)
JOIN (
    WITH runner_results AS (FROM runner) FROM $query(features/result_times_margins)
) USING (race_code_uma)
