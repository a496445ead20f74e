FROM $query(exports/deliverable_keys)
EXCEPT
FROM (
    WITH race_cards AS (FROM merged_cards), race_entries AS (FROM merged_entries),
        runner_results AS (FROM merged_results)
    FROM $query(exports/deliverable_keys)
)
