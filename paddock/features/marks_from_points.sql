-- Reads `points`, which the enclosing statement defines.
WITH banded AS (
    SELECT race_code, race_code_uma, shirushi_point, forecast_rank,
        CASE WHEN forecast_rank IN (1, 2, 3) THEN '1～3' WHEN forecast_rank IN (4, 5, 6) THEN '4～6'
            WHEN forecast_rank > 6 OR forecast_price >= 50 THEN '7以上' END AS band
    FROM runner JOIN points USING (race_code_uma)
),
ranked AS (
    SELECT a.race_code_uma, a.shirushi_point, a.band, 1 + count(*) FILTER (
            b.shirushi_point > a.shirushi_point OR b.shirushi_point = a.shirushi_point
            AND (b.forecast_rank < a.forecast_rank OR b.forecast_rank IS NULL AND a.forecast_rank IS NOT NULL)
        ) AS place
    FROM banded a JOIN banded b ON a.race_code = b.race_code AND a.band IS NOT DISTINCT FROM b.band GROUP BY ALL
)
SELECT race_code_uma, shirushi_point, band AS shirushi_kubun_yosou_tansho_ninkijun, place AS shirushi_kubun_rank,
    mark AS shirushi_shirushi_label, strength::BIGINT AS shirushi_shirushi_num
FROM ranked LEFT JOIN (
    VALUES ('1～3', 1, '◎', 1), ('1～3', 2, '△', 4), ('4～6', 1, '○', 2), ('4～6', 2, '▲', 3),
        ('7以上', 1, '★', 5), ('7以上', 2, '×', 6)
) marks (band, place, mark, strength) USING (band, place)
