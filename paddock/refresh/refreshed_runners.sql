WITH before AS (
    SELECT race_code_uma, kishu_code, hasso_date, kakutei_chakujun_num, bataiju_zensou, kyori_kubun_zensou,
        chokyo_awase_uma_race_code_uma, chokyo_awase_uma_kaku_kubun, shirushi_shirushi_label
    FROM $query(plans/runner_table)
),
after AS (
    WITH race_cards AS (FROM merged_cards), race_entries AS (FROM merged_entries),
        runner_results AS (FROM merged_results)
    SELECT race_code_uma, kishu_code, hasso_date, kakutei_chakujun_num, bataiju_zensou, kyori_kubun_zensou,
        chokyo_awase_uma_race_code_uma, chokyo_awase_uma_kaku_kubun, shirushi_shirushi_label, race_code_jvd
    FROM $query(plans/runner_table)
),
same AS (SELECT * EXCLUDE (race_code_jvd) FROM after INTERSECT FROM before)
SELECT a.* EXCLUDE (race_code_jvd),
    CASE WHEN b.race_code_uma IS NULL THEN 'new'
        WHEN a.race_code_uma IN (SELECT race_code_uma FROM same) THEN 'same' ELSE 'changed' END AS status,
    CASE WHEN a.kakutei_chakujun_num >= 1 THEN if(b.kakutei_chakujun_num >= 1, 'both', 'after')
        ELSE if(b.kakutei_chakujun_num >= 1, 'before', 'never') END AS finisher_status,
    if(a.kakutei_chakujun_num >= 1 AND a.race_code_jvd IS NOT NULL, $integer(c.kyori), NULL) AS kyori
FROM after a
LEFT JOIN before b ON b.race_code_uma = a.race_code_uma
LEFT JOIN merged_cards c ON c.race_code = a.race_code_uma[:16]
