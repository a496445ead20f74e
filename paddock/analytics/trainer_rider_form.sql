SELECT a.race_code_uma, count(b.finish) AS trainer_starts, count(*) FILTER (b.finish = 1) AS trainer_wins,
    count(*) FILTER (b.finish <= 3) AS trainer_top3,
    if(a.kijosha IS NULL, NULL, count(*) FILTER (a.kijosha = b.kijosha)) AS pair_starts,
    if(a.kijosha IS NULL, NULL, count(*) FILTER (a.kijosha = b.kijosha AND b.finish = 1)) AS pair_wins,
    if(a.kijosha IS NULL, NULL, count(*) FILTER (a.kijosha = b.kijosha AND b.finish <= 3)) AS pair_top3
FROM runner a LEFT JOIN finisher b
    ON a.chokyoshi_code = b.chokyoshi_code AND b.race_day < a.race_day AND b.race_day >= a.race_day - 365
WHERE a.race_day IS NOT NULL AND a.chokyoshi_code IS NOT NULL
GROUP BY a.race_code_uma, a.kijosha
