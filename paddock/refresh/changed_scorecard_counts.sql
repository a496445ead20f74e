WITH versions AS (
    SELECT 0 AS is_after, * FROM $query(plans/trainer_rider_scorecard)
    UNION ALL
    SELECT 1, * FROM (WITH runner_results AS (FROM merged_results) FROM $query(plans/trainer_rider_scorecard))
)
SELECT chokyoshi_code, chokyo_kijosha, track_code1_dirtsiba_label AS surface,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN max(is_after) = 1 THEN 'inserted' ELSE 'deleted' END AS action,
    max(count_total_races * (1 - is_after)) AS total_before, max(COLUMNS('^count_') * is_after)
FROM versions v GROUP BY 1, 2, 3
HAVING count(*) = 1 OR count(DISTINCT (v.count_1chaku, v.count_2chaku, v.count_3chaku, v.count_4chaku_ika)) = 2
