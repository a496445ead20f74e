WITH last_slot AS (
    SELECT DISTINCT ON (race_code, bet) * FROM payout_slot WHERE number_text IS NOT NULL ORDER BY slot DESC
)
SELECT race_code_uma,
    if(kakutei_chakujun = '01' AND w.slot > 0, w.amount_text, '0') AS tansho_haraimodoshi,
    $integer(tansho_haraimodoshi) AS tansho_haraimodoshi_num,
    if(kakutei_chakujun IN ('01', '02', '03') AND p.slot > 0, p.amount_text, '0') AS fukusho_haraimodoshi,
    $integer(fukusho_haraimodoshi) AS fukusho_haraimodoshi_num
FROM runner
LEFT JOIN (FROM last_slot WHERE bet = 'win') w USING (race_code)
LEFT JOIN (FROM last_slot WHERE bet = 'place') p USING (race_code)
