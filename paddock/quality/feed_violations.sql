SELECT *, count(*) AS row_count FROM (
    SELECT 'race_cards' AS table_name, race_code AS row_key, 'unlisted_venue' AS rule
    FROM card WHERE race_code_jvd IS NULL
    UNION ALL SELECT 'race_cards', race_code, if(hasso_jikoku IS NULL, 'missing_post_time', 'malformed_post_time')
    FROM card WHERE post_time IS NULL
    UNION ALL SELECT 'race_entries', race_code_uma, 'no_card' FROM runner ANTI JOIN race_cards USING (race_code)
    UNION ALL SELECT 'race_results', race_code, 'no_card' FROM race_results ANTI JOIN race_cards USING (race_code)
    UNION ALL SELECT 'race_entries', race_code_uma, if(horse IS NULL, 'no_horse', 'no_pedigree')
    FROM runner ANTI JOIN pedigrees USING (ketto_toroku_bango)
    UNION ALL SELECT feed, race_code_uma, 'no_entry' FROM (
        SELECT 'runner_results' AS feed, race_code_uma FROM runner_results
        UNION ALL SELECT 'runner_comments', race_code_uma FROM runner_comments
        UNION ALL SELECT 'forecast_odds', race_uma_code FROM forecast_odds
        UNION ALL SELECT 'live_odds', race_uma_code FROM live_odds
    ) ANTI JOIN race_entries USING (race_code_uma)
    UNION ALL SELECT 'forecast_odds', race_uma_code, 'repeated_key'
    FROM forecast_odds QUALIFY count(*) OVER (PARTITION BY race_uma_code) > 1
    UNION ALL SELECT 'forecast_odds', race_uma_code, 'malformed_number' FROM forecast_odds
    WHERE yosou_tan_ninki IS NOT NULL AND $integer(yosou_tan_ninki) IS NULL
        OR yosou_tan_odds IS NOT NULL AND $decimal(yosou_tan_odds) IS NULL
)
GROUP BY ALL
