WITH RECURSIVE duel AS MATERIALIZED (FROM $query(analytics/race_duels)),
rating (pass, horse, duels, score, strength) AS (
    SELECT 0, horse, count(rival), coalesce(sum(points), 0), 1::DOUBLE
    FROM (SELECT DISTINCT horse FROM finisher WHERE horse IS NOT NULL) LEFT JOIN duel USING (horse) GROUP BY horse
    UNION ALL
    SELECT own.pass + 1, own.horse, own.duels, own.score,
        (own.score + 1) / (2 / (own.strength + 1) + coalesce(sum(1 / (own.strength + other.strength)), 0))
    FROM rating own LEFT JOIN duel USING (horse) LEFT JOIN rating other ON other.horse = rival
    WHERE own.pass < 10 GROUP BY own.pass, own.horse, own.duels, own.score, own.strength
)
SELECT horse AS ketto_toroku_bango, duels, score, strength FROM rating WHERE pass = 10
