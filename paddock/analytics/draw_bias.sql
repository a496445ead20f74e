WITH share AS (SELECT race_code, count(*) FILTER (finish = 1) / count(*) AS fair FROM finisher GROUP BY ALL)
SELECT keibajo_code, surface, distance, $integer(wakuban) AS wakuban, count(*) AS starts,
    count(*) FILTER (finish = 1) AS wins, sum(fair) AS expected_wins, wins / nullif(expected_wins, 0) AS impact
FROM finisher JOIN share USING (race_code)
WHERE surface IS NOT NULL AND distance IS NOT NULL AND $integer(wakuban) IS NOT NULL
GROUP BY 1, 2, 3, 4
