SELECT chokyoshi_code, last(chokyoshimei ORDER BY post_time, race_code_uma) AS chokyoshimei, chokyo_kijosha,
    rider_kind AS cross_kijosha_kubun, surface AS track_code1_dirtsiba_label,
    sum(tansho_haraimodoshi_num)::BIGINT AS total_tansho_haraimodoshi,
    sum(fukusho_haraimodoshi_num)::BIGINT AS total_fukusho_haraimodoshi,
    count(*) FILTER (finish = 1) AS count_1chaku, count(*) FILTER (finish = 2) AS count_2chaku,
    count(*) FILTER (finish = 3) AS count_3chaku, count(*) FILTER (finish > 3) AS count_4chaku_ika,
    count(*) AS count_total_races
FROM scored_finisher JOIN $query(features/listed_payouts) USING (race_code_uma)
WHERE year(post_time) IN (2021, 2022, 2023)
GROUP BY ALL
