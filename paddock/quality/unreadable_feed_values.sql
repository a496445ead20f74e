WITH cell (table_name, row_key, column_name, value) AS (
    SELECT 'race_cards', * FROM (UNPIVOT race_cards ON COLUMNS(* EXCLUDE (race_code)))
    UNION ALL SELECT 'race_entries', race_code_uma, name, value
        FROM (UNPIVOT race_entries ON COLUMNS(* EXCLUDE (race_code_uma, created, modified)))
    UNION ALL SELECT 'race_results', * FROM (UNPIVOT race_results ON COLUMNS(* EXCLUDE (race_code)))
    UNION ALL SELECT 'runner_results', * FROM (UNPIVOT runner_results ON COLUMNS(* EXCLUDE (race_code_uma)))
    UNION ALL SELECT 'forecast_odds', * FROM (UNPIVOT forecast_odds ON yosou_tan_ninki, yosou_tan_odds)
    UNION ALL SELECT 'live_odds', race_uma_code, name, value FROM (UNPIVOT live_odds ON tansho_ninkijun, tansho_odds)
),
code (columns, listed) AS (
    VALUES ('heichi_shogai_kubun|track_code1_dirtsiba', '[01]'), ('pace|track_code2_lrs|seibetsu_code', '[0-2]'),
        ('babajotai_code', '[0-3]'), ('chuo_chiho_kubun', '[0-4]'), ('grade_code', '[0-5]'),
        ('course_kubun|track_code3_inout|tenko_code', '[0-6]'), ('kyoso_joken_age_limit', '[0-8]'),
        ('kishu_tozai_shozoku_code|chokyoshi_tracen_kubun', '[1-3]'), ('ijo_kubun_code1', '[1-7]'),
        ('kishu_minarai_code|corner4_ichidori|chokyo._yajirushi', '[1-5]'), ('chokyo._ichidori', '[1-9]'),
        ('keibajo_code', '0[0-9]'), ('bettei_barei_handicap_summary_code', '0[0-3]|90'), ('ijo_kubun_code2', '0[1-6]'),
        ('.*_shozokubasho_code', '00[1-3]'), ('kyoso_joken_kubun', '0000[1-4]|(05|10|16)000'),
        ('chakusa_code2', '[0-578]'), ('chokyo_awase_flag', '[12]'),
        ('blinker_shiyo_kubun|kishu_norikawari_kubun|chokyo._flag|record_flag', '[01]')
),
repeat_count (cell_id) AS (
    SELECT race_code_uma || '1' FROM race_entries WHERE chokyo1_course = '坂' OR chokyo1_basho = 'プール'
    UNION ALL SELECT race_code_uma || '2' FROM race_entries WHERE chokyo2_course = '坂' OR chokyo2_basho = 'プール'
    UNION ALL SELECT race_code_uma || '3' FROM race_entries WHERE chokyo3_course = '坂' OR chokyo3_basho = 'プール'
)
SELECT table_name, column_name, value, count(*) AS row_count,
    min($date(row_key[:8])) AS first_day, max($date(row_key[:8])) AS last_day
FROM labels, cell LEFT JOIN (
    SELECT column_name, listed FROM (SELECT DISTINCT column_name FROM cell) JOIN code ON column_name SIMILAR TO columns
) USING (column_name)
WHERE trim(value, ' ') != '' AND CASE
    WHEN listed IS NOT NULL THEN value NOT SIMILAR TO listed
    WHEN column_name SIMILAR TO 'chokyo._ashiiro' THEN NOT list_contains(efforts || map_keys(respelled), value)
    WHEN column_name SIMILAR TO '.*_nengappi|data_sakusei_ymd' THEN $date(value) IS NULL
    WHEN column_name = 'hasso_jikoku' THEN replace(value, ':', '') NOT SIMILAR TO '([01]?[0-9]|2[0-3])[0-5][0-9]'
    WHEN column_name = 'soha_time' THEN $decimal(value[1]) + $decimal(value[2:3]) + $decimal(value[4]) IS NULL
    WHEN column_name SIMILAR TO 'chokyo._6f' AND row_key || column_name[7] IN (FROM repeat_count)
        THEN try_cast(regexp_replace(value, '[^0-9]', '', 'g') AS BIGINT) IS NULL
    WHEN column_name SIMILAR TO 'kyori|.*_tosu|barei|.*umaban|.*_haraimodoshikin|.*_ninki(jun)?|.*_juni|rotation.'
        OR column_name SIMILAR TO 'kakutei_chakujun|bataiju|zogen_sa|race_num|wakuban|chokyo_honsu_.*'
        OR column_name IN ('record_shisu', 'chakusa_code1') THEN $integer(value) IS NULL
    WHEN column_name SIMILAR TO 'futan_juryo|rating|speed_shisu.|.*_[1-8]f|.*_odds|time_sa'
        THEN $decimal(value) IS NULL END
GROUP BY ALL
