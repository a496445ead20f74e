WITH season AS (
    SELECT year(race_day) AS year, kishu_code,
        last(kishumei ORDER BY race_code_uma) FILTER (kishumei IS NOT NULL) AS kishumei, count(*) AS rides,
        count(*) FILTER (finish = 1) AS firsts, count(*) FILTER (finish = 2) AS seconds,
        count(*) FILTER (finish = 3) AS thirds, count(*) FILTER (jockey_rode) AS rode_workout
    FROM finisher WHERE race_day IS NOT NULL AND kishu_code IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY (firsts, seconds, thirds) DESC) AS position
FROM season QUALIFY position <= 20
