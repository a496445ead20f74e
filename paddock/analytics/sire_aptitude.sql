WITH sire AS (SELECT ketto_toroku_bango, ketto1_f_hanshoku_toroku_bango AS sire_id, ketto1_f_bamei AS name FROM pedigrees),
usual_name AS (
    SELECT DISTINCT ON (sire_id) sire_id, name AS sire_name
    FROM sire WHERE name != '' GROUP BY sire_id, name ORDER BY count(*) DESC, name
),
counted AS (
    SELECT *, avg((finish <= 3)::INT) OVER (PARTITION BY sire_id) AS sire_rate
    FROM finisher JOIN sire USING (ketto_toroku_bango)
    WHERE surface IS NOT NULL AND distance_band IS NOT NULL AND sire_id IS NOT NULL
)
SELECT sire_id, surface, distance_band, sire_name, count(DISTINCT horse) AS horses,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    top3 / starts / nullif(max(sire_rate), 0) AS lift
FROM counted LEFT JOIN usual_name USING (sire_id) GROUP BY 1, 2, 3, 4
