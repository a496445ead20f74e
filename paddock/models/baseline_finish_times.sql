-- The rows that the finish time model predicts, without the prediction.
WITH run AS (
    SELECT *, time_tenths / 10 AS actual_seconds FROM finisher
    WHERE time_tenths IS NOT NULL AND surface IS NOT NULL AND distance > 0
)
SELECT race_code_uma, actual_seconds,
    distance * (SELECT sum(actual_seconds) / sum(distance) FROM run WHERE race_day < '2024-01-01') AS baseline_seconds
FROM run WHERE race_day >= '2024-01-01'
