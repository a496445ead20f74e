SELECT chokyoshi_code, kijosha AS chokyo_kijosha, count(*) AS workouts, (sum(count(*)) OVER ())::BIGINT AS total
FROM workout JOIN race_entries USING (race_code_uma)
WHERE chokyoshi_code IS NOT NULL AND nengappi != '' AND kijosha != ''
GROUP BY 1, 2 QUALIFY 1000 * workouts >= total
