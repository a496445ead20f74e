WITH best AS (
    SELECT DISTINCT ON (keibajo_code, surface, distance, race_day)
        keibajo_code, surface, distance, race_day, race_code_uma, time_tenths
    FROM finisher
    WHERE time_tenths IS NOT NULL AND race_day IS NOT NULL AND surface IS NOT NULL AND distance IS NOT NULL
    ORDER BY time_tenths, race_code_uma
)
SELECT *, lag(time_tenths) OVER course - time_tenths AS gain_tenths, lead(race_day) OVER course - race_day AS days_stood
FROM best a ANTI JOIN best b ON a.keibajo_code = b.keibajo_code AND a.surface = b.surface AND a.distance = b.distance
    AND b.race_day < a.race_day AND b.time_tenths <= a.time_tenths
WINDOW course AS (PARTITION BY keibajo_code, surface, distance ORDER BY race_day)
