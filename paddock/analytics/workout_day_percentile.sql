SELECT race_code_uma, r1 AS last_furlong, count(*) OVER session AS peers, rank() OVER (session ORDER BY r1) AS day_rank,
    100 * cume_dist() OVER (session ORDER BY r1 DESC) AS percentile, median(r1) OVER session AS day_median
FROM runner WHERE NOT pool AND workout_date IS NOT NULL AND basho || course IS NOT NULL AND r1 > 0
WINDOW session AS (PARTITION BY workout_date, basho, course)
