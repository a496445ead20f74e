SELECT table_name, row_count, width::BIGINT AS column_count FROM (
    SELECT 'schedule' AS table_name, count(DISTINCT race_day) AS row_count, 7 AS width FROM card
    UNION ALL SELECT 'race', count(*), 56 FROM race_cards
    UNION ALL SELECT 'race_uma', count(*), 333 FROM race_entries
    UNION ALL SELECT 'race_uma_details', count(*), 378 FROM finisher
    UNION ALL SELECT 'race_uma_chokyo', count(*), 45 FROM workout WHERE nengappi != ''
    UNION ALL SELECT 'cross_kijosha_chokyoshi', count(*), 12 FROM $query(plans/trainer_rider_scorecard)
)
