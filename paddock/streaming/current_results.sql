SELECT race_code_uma, update_id, race_code_uma NOT IN (SELECT race_code_uma FROM runner_results) AS is_new,
    m.kakutei_chakujun, m.bataiju, m.ijo_kubun_code1, m.kohan_3f
FROM merged_results m LEFT JOIN winning_result USING (race_code_uma)
