WITH before AS (FROM $query(plans/schedule_table)),
after AS (WITH race_cards AS (FROM merged_cards) FROM $query(plans/schedule_table)),
sent AS (SELECT 1::BIGINT AS run, * FROM before UNION ALL SELECT 2, * FROM (FROM after EXCEPT FROM before))
SELECT run, id, period2_end::VARCHAR AS period2_end,
    sha256(printf('{"id": "%s", "month_day": "%s", "period1_start": "%s", "period2_end": "%s", "year": "%s"}',
        id, month_day, period1_start::VARCHAR, period2_end::VARCHAR, year)) AS content_hash,
    printf('schedule_%s_%s%s.csv', min(id) OVER whole, max(id) OVER whole,
        if(count(*) OVER whole > 1000, printf('_part%03d', (row_number() OVER (whole ORDER BY id) + 999) // 1000), ''))
        AS file_name
FROM sent WINDOW whole AS (PARTITION BY run)
