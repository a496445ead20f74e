-- Each name adopts the smallest label among its neighbours until nothing changes.
WITH RECURSIVE name AS (SELECT DISTINCT bamei FROM race_entries WHERE bamei != ''),
pair AS (
    SELECT bamei, partner_name FROM runner WHERE bamei != '' AND partner_name != bamei AND partner_name IN (FROM name)
),
link (a, b) AS (FROM pair UNION SELECT partner_name, bamei FROM pair),
labelled (bamei, group_name) USING KEY (bamei) AS (
    SELECT bamei, bamei FROM name
    UNION ALL
    SELECT b, min(news.group_name)
    FROM labelled news JOIN link ON a = news.bamei JOIN recurring.labelled held ON b = held.bamei
    WHERE news.group_name < held.group_name GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size,
    (SELECT count(*) FROM link WHERE a = bamei) AS partners
FROM labelled
