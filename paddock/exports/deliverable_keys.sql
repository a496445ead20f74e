FROM (
    SELECT DISTINCT 'schedule' AS table_name, kaisai_nengappi AS row_key FROM card WHERE race_day IS NOT NULL
    UNION ALL SELECT 'race', race_code_jvd FROM card WHERE post_time IS NOT NULL
    UNION ALL SELECT 'race_uma_details', race_code_uma_jvd FROM finisher WHERE post_time IS NOT NULL
)
WHERE row_key IS NOT NULL
