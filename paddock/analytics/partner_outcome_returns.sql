SELECT chokyo_awase_kubun AS outcome, coalesce(chokyo_awase_uma_kaku_kubun, '-') AS partner_class,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    avg(matched_win) / 100 AS win_return, avg(matched_place) / 100 AS place_return
FROM finisher JOIN $query(features/partner_note_outcome) USING (race_code_uma)
LEFT JOIN $query(features/partner_last_race) USING (race_code_uma)
GROUP BY ALL
