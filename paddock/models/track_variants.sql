-- Pass p leaves each run with the variant of its track day and the factor of its horse.
WITH RECURSIVE fitted AS (
    SELECT 0 AS pass, horse, race_day, keibajo_code, surface,
        time_tenths / avg(time_tenths) OVER (PARTITION BY surface, distance) AS ratio,
        1::DOUBLE AS variant, 1::DOUBLE AS factor
    FROM finisher
    WHERE heichi_shogai_kubun = '0' AND COLUMNS('^(time_tenths|horse|race_day|surface|distance)$') IS NOT NULL
    UNION ALL
    SELECT * REPLACE (avg(ratio / variant) OVER (PARTITION BY horse) AS factor) FROM (
        SELECT * REPLACE (
            pass + 1 AS pass, avg(ratio / factor) OVER (PARTITION BY race_day, keibajo_code, surface) AS variant
        )
        FROM fitted WHERE pass < 10
    )
)
SELECT race_day, keibajo_code, surface, count(*) AS runs, avg(ratio) AS mean_ratio, max(variant) AS variant
FROM fitted WHERE pass = 10 GROUP BY ALL
