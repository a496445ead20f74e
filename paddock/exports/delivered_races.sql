-- Without the file names.
WITH before AS (FROM $query(plans/race_table)),
after AS (WITH race_cards AS (FROM merged_cards) FROM $query(plans/race_table))
SELECT run, race_code_jvd, hasso_date::VARCHAR AS hasso_date, kyori, track_code1_dirtsiba_label,
    nullif(race_tanpyo, '') AS race_tanpyo
FROM (SELECT 1::BIGINT AS run, * FROM before UNION ALL SELECT 2, * FROM (FROM after EXCEPT FROM before))
WHERE race_code_jvd IS NOT NULL AND hasso_date IS NOT NULL
