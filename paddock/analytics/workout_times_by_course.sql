-- The exact times that the workout standards summarise.
SELECT basho, course, split_name, list(seconds ORDER BY seconds) AS times
FROM (
    SELECT basho, course, unnest(['1f', '5f', '6f']) AS split_name, unnest([r1, r5, if(hill, NULL, r6)]) AS seconds
    FROM workout WHERE NOT pool AND basho || course IS NOT NULL
)
WHERE seconds > 0 GROUP BY ALL
