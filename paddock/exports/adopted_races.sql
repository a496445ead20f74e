-- Without the hashes.
SELECT race_code_jvd, bool_or(run = 2) AS delivered FROM $query(exports/delivered_races) GROUP BY ALL
