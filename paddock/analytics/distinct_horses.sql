-- The exact counts that the sketches estimate.
SELECT chokyoshi_code, year(race_day) AS year, count(*) AS entries, count(DISTINCT horse) AS horses
FROM runner WHERE race_day IS NOT NULL AND horse IS NOT NULL AND chokyoshi_code IS NOT NULL
GROUP BY CUBE (chokyoshi_code, year) HAVING entries > 0
