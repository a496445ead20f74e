-- Every finisher against every other one of its race.
WITH field AS (SELECT race_code, horse, min(finish) AS finish FROM finisher WHERE horse IS NOT NULL GROUP BY ALL)
SELECT race_code, a.horse, b.horse AS rival, (1 + sign(b.finish - a.finish)) / 2 AS points
FROM field a JOIN field b USING (race_code) WHERE a.horse != b.horse
