SELECT year(race_day) AS year, coalesce(shirushi_shirushi_label, '-') AS mark, count(DISTINCT race_code) AS races,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    avg(matched_win) / 100 AS win_return, avg(matched_place) / 100 AS place_return
FROM finisher JOIN $query(features/tip_marks) USING (race_code_uma)
WHERE race_day IS NOT NULL GROUP BY ALL
