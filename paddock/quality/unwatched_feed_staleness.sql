WITH silent AS (
    SELECT w.table_name, strftime((w.logged_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR, '%Y-%m') AS month,
        (epoch_us(r.logged_at) - epoch_us(w.logged_at)) // 1000000 AS wait
    FROM (SELECT DISTINCT * EXCLUDE (job_kind) FROM table_write) w
    ASOF LEFT JOIN relevant_event r ON w.logged_at <= r.logged_at
    WHERE dataset = 'racing_feed' AND w.table_name = 'runner_comments'
        OR dataset = 'racing_odds' AND w.table_name IN ('forecast_odds', 'live_odds')
)
SELECT table_name, month, count(*) AS writes, count(*) - count(wait) AS still_waiting,
    max(wait) AS max_wait_seconds, avg(wait) AS mean_wait_seconds
FROM silent GROUP BY ALL
