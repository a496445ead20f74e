-- Without the hashes.
SELECT race_code_jvd, ['kept', 'inserted', 'updated'][sum(run)::BIGINT] AS action,
    TIMESTAMPTZ '2024-07-01 00:00:00+00' + to_hours(7 * 24 * (max(run) - 1)) AS exported_at
FROM $query(exports/delivered_races) GROUP BY ALL
