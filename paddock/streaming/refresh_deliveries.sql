-- If phase 1 has no relevant event, phase 2 delivers all of the merged tables.
WITH before AS (FROM $query(streaming/deliverable_rows)),
after AS (WITH race_cards AS (FROM merged_cards) FROM $query(streaming/deliverable_rows)),
active AS (SELECT DISTINCT if(logged_at < TIMESTAMPTZ '2023-01-01 00:00:00+00', 1, 2) FROM relevant_event),
first_phase AS (FROM before WHERE 1 IN (FROM active))
SELECT 1::BIGINT AS phase, table_name, row_key FROM first_phase
UNION ALL
SELECT 2, table_name, row_key FROM (FROM after EXCEPT FROM first_phase) WHERE 2 IN (FROM active)
