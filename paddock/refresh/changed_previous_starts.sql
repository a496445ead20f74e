WITH before AS (FROM $query(features/previous_entries)),
after AS (
    WITH race_cards AS (FROM merged_cards), race_entries AS (FROM merged_entries),
        runner_results AS (FROM merged_results)
    FROM $query(features/previous_entries)
)
SELECT race_code_uma, if(race_code_uma IN (SELECT race_code_uma FROM before), 'updated', 'inserted') AS action,
    previous_key, bataiju_zensou, kyori_zensou,
    race_code_uma IN (SELECT race_code_uma FROM entry_updates UNION SELECT race_code_uma FROM result_updates)
        OR race_code_uma[:16] IN (SELECT race_code FROM card_updates) AS own_update
FROM (FROM after EXCEPT FROM before)
