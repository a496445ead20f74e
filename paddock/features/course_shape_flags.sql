WITH shape AS (
    SELECT race_code,
        v IN ('03', '06', '08', '09') AND distance >= 1700 AS keibajo_komawari_curve4_flag,
        distance >= CASE WHEN v = '04' THEN 2100 WHEN v = '02' THEN 1800
            WHEN v IN ('00', '01', '07') THEN MAP {'0': 1800, '1': 2000}[ground] END AS keibajo_omawari_curve4_flag,
        v IN ('03', '05', '06', '08', '09')
            OR v IN ('00', '01', '07') AND '0' IN (ground, track) AS keibajo_straight_short_flag,
        ground = '1' AND (v = '04' OR v IN ('01', '07') AND track = '1') AS keibajo_straight_long_flag
    FROM (
        SELECT race_code, distance, keibajo_code AS v, track_code1_dirtsiba AS ground, track_code3_inout AS track
        FROM card LEFT JOIN race_results USING (race_code)
    )
)
SELECT race_code, if(COLUMNS('_flag$'), 'はい', 'いいえ') FROM shape
