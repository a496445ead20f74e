SELECT race_code_uma, tansho_haraimodoshi_num, fukusho_haraimodoshi_num, matched_win, matched_place,
    (tansho_haraimodoshi_num = matched_win AND fukusho_haraimodoshi_num = matched_place) IS NOT TRUE AS differs
FROM runner JOIN $query(features/listed_payouts) USING (race_code_uma)
