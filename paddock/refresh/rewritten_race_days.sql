WITH before AS (FROM $query(plans/race_table)),
after AS (WITH race_cards AS (FROM merged_cards) FROM $query(plans/race_table)),
touched AS (SELECT race_code FROM (FROM after EXCEPT FROM before))
SELECT coalesce(strftime(hasso_date, '%Y%m%d'), 'none') AS race_day,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    bool_or(race_code IN (FROM touched)) AS rewritten,
    coalesce(sum(kyori) FILTER (is_after), 0)::BIGINT AS metres_after
FROM (SELECT false AS is_after, * FROM before UNION ALL SELECT true, * FROM after)
GROUP BY ALL
