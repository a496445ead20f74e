WITH rated AS (
    SELECT race_code_uma, horse, race_day, time_tenths, median(time_tenths) OVER conditions AS par_tenths,
        count(*) OVER conditions AS par_runs, 100 * par_tenths / time_tenths AS figure
    FROM finisher WHERE time_tenths IS NOT NULL AND surface IS NOT NULL AND distance IS NOT NULL
    WINDOW conditions AS (PARTITION BY keibajo_code, surface, distance, heichi_shogai_kubun, babajotai_code)
)
SELECT a.* EXCLUDE (horse, race_day), max(b.figure) AS best_before
FROM rated a LEFT JOIN rated b ON a.horse = b.horse AND b.race_day < a.race_day GROUP BY ALL
