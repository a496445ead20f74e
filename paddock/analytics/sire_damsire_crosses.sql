WITH mating AS (
    SELECT ketto1_f_hanshoku_toroku_bango AS sire_id, ketto5_mf_hanshoku_toroku_bango AS damsire_id,
        count(DISTINCT horse) AS horses, count(*) AS starts, count(*) FILTER (finish <= 3) AS top3,
        top3 / starts AS top3_rate
    FROM finisher JOIN pedigrees USING (ketto_toroku_bango) GROUP BY 1, 2
)
SELECT sire_id, row_number() OVER (PARTITION BY sire_id ORDER BY top3_rate DESC, starts DESC, damsire_id) AS position,
    * EXCLUDE (sire_id)
FROM mating WHERE starts >= 10 AND horses >= 2 AND sire_id || damsire_id IS NOT NULL
QUALIFY position <= 3
