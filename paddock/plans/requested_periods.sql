WITH period (period, first_day, last_day) AS (
    VALUES ('day', '2023-12-31', '2023-12-31'), ('recent', '2024-06-01', '2024-07-07'),
        ('years', '2021-01-01', '2023-12-31')
),
refreshed AS (WITH race_cards AS (FROM merged_cards) FROM $query(plans/race_table)),
stored (phase, table_name, row_key, hasso_date, kyori) AS (
    SELECT 1::BIGINT, 'race', race_code, post_time, distance FROM card
    UNION ALL SELECT 1, 'race_uma', race_code_uma, post_time, NULL FROM runner
    UNION ALL SELECT 1, 'race_uma_details', race_code_uma, post_time, if(race_code_uma_jvd IS NULL, NULL, distance)
        FROM finisher
    UNION ALL SELECT 2, 'race', race_code, hasso_date, kyori FROM refreshed
)
SELECT stored.*, period FROM stored JOIN period ON hasso_date::DATE BETWEEN first_day::DATE AND last_day::DATE
