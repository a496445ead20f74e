SELECT keibajo_code, surface, coalesce(pace_label, '-') AS pace,
    CASE WHEN c = 1 THEN 'lead' WHEN 3 * c <= n THEN 'front' WHEN 3 * c <= 2 * n THEN 'middle' ELSE 'back' END AS style,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    sum(c - finish)::BIGINT AS places_gained, avg(closing) FILTER (closing > 0) / 10 AS mean_last_3f
FROM (
    SELECT *, count(*) OVER (PARTITION BY race_code) AS n, $integer(corner4_juni) AS c, $decimal(kohan_3f) AS closing
    FROM finisher
)
WHERE c >= 1 AND surface IS NOT NULL GROUP BY ALL
