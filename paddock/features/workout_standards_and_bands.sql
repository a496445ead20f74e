SELECT race_code_uma,
    if(r1 <= last_furlong, 'はい', NULL) AS chokyo_check_time_1f_flag,
    if(if(hill, r5, r6) <= whole_run, 'はい', NULL) AS chokyo_check_time_4f_6f_flag,
    [b FOR b IN ['64.0～65.9', '66.0～67.9', '68.0～69.9', '70.0～'] IF wood AND b[:4]::DOUBLE <= r5][-1]
        AS chokyo_5f_wood_kubun,
    [b FOR b IN ['50.0～51.9', '52.0～53.9', '54.0～55.9', '56.0～'] IF wood AND b[:4]::DOUBLE <= r4][-1]
        AS chokyo_4f_wood_kubun,
    [b FOR b IN ['11.0～11.4', '11.5～11.9', '12.0～12.4', '12.5～'] IF wood AND b[:4]::DOUBLE <= r1][-1]
        AS chokyo_1f_wood_kubun,
    [b FOR b IN ['50.0～51.9', '52.0～53.9', '54.0～55.9', '56.0～57.9']
        IF hill AND whole_run IS NOT NULL AND r5 BETWEEN b[:4]::DOUBLE AND b[6:]::DOUBLE][1] AS chokyo_4f_hanro_kubun
FROM runner LEFT JOIN (
    VALUES ('栗東', '坂', 12.4, 53.9), ('美南', '坂', 12.5, 54.9), ('栗東', 'CW', 11.6, 82.9), ('美南', 'Ｗ', 11.7, 83.9)
) standards (basho, course, last_furlong, whole_run) USING (basho, course)
