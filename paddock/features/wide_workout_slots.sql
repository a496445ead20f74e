WITH normalised AS (
    SELECT race_code_uma, slot, workout_date AS nengappi_date, course_kind AS course_kubun,
        repeats AS hanro_pool_kaisu_int, COLUMNS('_float$'),
        coalesce(lane, ichidori) AS ichidori_label,
        if(slot = 1 AND ashiiro = '直強目', '強め', coalesce(effort, ashiiro)) AS ashiiro_label,
        trend AS yajirushi_label
    FROM $query(features/slot_times)
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^chokyo._(slot|race_code_uma)'))
FROM (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo1_\0' FROM normalised WHERE slot = 1)
JOIN (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo2_\0' FROM normalised WHERE slot = 2) USING (race_code_uma)
JOIN (SELECT race_code_uma, COLUMNS('.+') AS 'chokyo3_\0' FROM normalised WHERE slot = 3) USING (race_code_uma)
