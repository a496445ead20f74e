WITH delivered AS (
    FROM (SELECT * EXCLUDE (update_id, issued_at, received_at, created, modified) FROM winning_entry)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (race_code_uma))))
),
held AS (
    FROM (SELECT * EXCLUDE (created, modified) FROM race_entries SEMI JOIN entry_updates USING (race_code_uma))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (race_code_uma))))
),
changed AS (
    SELECT race_code_uma, string_agg(name, ',' ORDER BY name) AS names
    FROM (FROM held EXCEPT FROM delivered) GROUP BY ALL
)
SELECT race_code_uma,
    CASE WHEN e.umaban IS NULL THEN 'new' WHEN names IS NULL THEN 'unchanged' ELSE 'changed' END AS status,
    coalesce(names, '') AS changed_columns, count(DISTINCT update_id) AS versions
FROM entry_updates LEFT JOIN race_entries e USING (race_code_uma) LEFT JOIN changed USING (race_code_uma)
GROUP BY ALL
