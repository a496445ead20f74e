WITH shared AS (
    SELECT bamei, count(*) AS horses, string_agg(horse, ',' ORDER BY horse) AS horse_ids,
        sum(entries)::BIGINT AS entries, list(since ORDER BY since)[2] AS shared_from
    FROM (
        SELECT bamei, horse, count(*) AS entries, min(kaisai_nengappi) AS since
        FROM runner WHERE horse IS NOT NULL AND bamei != '' GROUP BY ALL
    )
    GROUP BY bamei HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM runner WHERE partner_name = shared.bamei AND kaisai_nengappi > shared_from)
    AS ambiguous_notes
FROM shared
