SELECT grouping(chokyoshi_code, rider_kind, surface) AS rolled_up, chokyoshi_code, rider_kind, surface,
    count(DISTINCT horse) AS horses,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    avg(matched_win) / 100 AS win_return, avg(matched_place) / 100 AS place_return
FROM finisher GROUP BY CUBE (chokyoshi_code, rider_kind, surface) HAVING starts > 0
