WITH weighed AS (
    SELECT *, $integer(bataiju) AS kg,
        CASE WHEN kg < 440 THEN '439kg以下' WHEN kg > 499 THEN '500kg以上'
            ELSE (kg - kg % 20) || '～' || (kg - kg % 20 + 19) || 'kg' END AS weight_band
    FROM runner
)
SELECT a.race_code_uma, previous_key, bataiju_zensou,
    a.weight_band AS bataiju_kubun, b.weight_band AS bataiju_kubun_zensou,
    b.distance_band AS kyori_kubun_zensou, b.surface AS track_code1_label_dirtsiba_zensou,
    if(a.distance > b.distance, 'はい', 'いいえ') AS kyori_extension_flag,
    if(a.distance < b.distance, 'はい', 'いいえ') AS kyori_shortening_flag,
    if(b.surface || a.surface = '芝ダ', 'はい', 'いいえ') AS siba_to_dirt_flag,
    if(b.surface || a.surface = 'ダ芝', 'はい', 'いいえ') AS dirt_to_siba_flag
FROM weighed a JOIN $query(features/previous_entries) USING (race_code_uma)
LEFT JOIN weighed b ON b.race_code_uma = previous_key
