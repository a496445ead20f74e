WITH before AS (FROM $query(plans/workout_table)),
after AS (WITH race_entries AS (FROM merged_entries) FROM $query(plans/workout_table))
SELECT race_code_uma, chokyo_data_kubun::BIGINT AS slot,
    CASE WHEN before.race_code IS NULL THEN 'inserted' WHEN after.race_code IS NULL THEN 'deleted'
        WHEN update_id IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    after.chokyo_nengappi, after.chokyo_kijosha, after.chokyo_1f_float
FROM before FULL JOIN after USING (race_code_uma, chokyo_data_kubun) LEFT JOIN winning_entry USING (race_code_uma)
