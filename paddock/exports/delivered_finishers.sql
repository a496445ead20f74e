WITH before AS (FROM $query(exports/finisher_changes)),
after AS (WITH runner_results AS (FROM merged_results) FROM $query(exports/finisher_changes)),
sent AS (
    SELECT *, (row_number() OVER (PARTITION BY run ORDER BY race_code_uma_jvd) + 999) // 1000 AS part
    FROM (SELECT 1::BIGINT AS run, * FROM before UNION ALL SELECT 2, * FROM (FROM after EXCEPT FROM before))
)
SELECT run, race_code_uma_jvd, kakutei_chakujun_num, nullif(bataiju, '') AS bataiju,
    nullif(bataiju_zensou, '') AS bataiju_zensou,
    printf('race_uma_details_%s_%s_part%03d.csv',
        min(race_code_uma[:8]) OVER file, max(race_code_uma[:8]) OVER file, part) AS file_name
FROM sent WINDOW file AS (PARTITION BY run, part)
