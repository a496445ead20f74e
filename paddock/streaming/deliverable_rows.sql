SELECT 'schedule' AS table_name, id AS row_key, '' AS content FROM $query(plans/schedule_table)
UNION ALL
SELECT 'race', race_code_jvd, to_json(race)::VARCHAR FROM $query(plans/race_table) race
WHERE race_code_jvd IS NOT NULL AND hasso_date IS NOT NULL
