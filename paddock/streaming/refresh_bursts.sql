WITH gap AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (ORDER BY logged_at) AS micros FROM relevant_event
)
SELECT min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS event_count,
    last(log_id ORDER BY logged_at, log_id) AS last_log_id
FROM (SELECT *, count(*) FILTER (micros > 300000000) OVER (ORDER BY logged_at) AS burst FROM gap)
GROUP BY burst
