SELECT year(race_day) AS year, chokyoshi_code, count(*) AS starts,
    count(*) FILTER (place = 1) AS firsts, count(*) FILTER (place = 2) AS seconds,
    count(*) FILTER (place = 3) AS thirds, count(*) FILTER (place IS DISTINCT FROM finish) AS revised
FROM runner JOIN (SELECT race_code_uma, $integer(kakutei_chakujun) AS place FROM merged_results) USING (race_code_uma)
WHERE place >= 1 AND race_day IS NOT NULL AND chokyoshi_code IS NOT NULL
GROUP BY ALL
