WITH counted AS (
    SELECT race_code[:8] AS race_day, 1 AS cards,
        (race_code IN (SELECT race_code FROM race_results))::INT AS cards_with_result,
        ($integer(toroku_tosu) IS DISTINCT FROM
            (SELECT count(*) FROM runner WHERE runner.race_code = card.race_code))::INT AS field_mismatches
    FROM card
    UNION ALL BY NAME
    SELECT race_code[:8] AS race_day, 1 AS entries,
        (race_code IN (SELECT race_code FROM race_cards))::INT AS with_card,
        (race_code_uma IN (SELECT race_code_uma FROM runner_results))::INT AS with_result,
        (horse IN (SELECT ketto_toroku_bango FROM pedigrees))::INT AS with_pedigree,
        (race_code_uma IN (SELECT race_code_uma FROM runner_comments))::INT AS with_comment,
        (race_code_uma IN (SELECT race_uma_code FROM forecast_odds))::INT AS with_forecast,
        (race_code_uma IN (SELECT race_uma_code FROM live_odds))::INT AS with_live_odds
    FROM runner
    UNION ALL BY NAME
    SELECT race_code_uma[:8] AS race_day, 1 AS orphan_results
    FROM runner_results ANTI JOIN race_entries USING (race_code_uma)
    UNION ALL BY NAME
    SELECT race_code[:8] AS race_day FROM race_results
)
SELECT race_day, coalesce(sum(COLUMNS(* EXCLUDE (race_day))), 0)::BIGINT FROM counted GROUP BY race_day
