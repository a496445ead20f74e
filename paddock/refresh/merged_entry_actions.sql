SELECT race_code_uma,
    CASE WHEN old.umaban IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    update_id, m.kishu_code, m.chokyo2_nengappi, m.chokyo3_1f, m.modified
FROM merged_entries m LEFT JOIN race_entries old USING (race_code_uma) LEFT JOIN winning_entry USING (race_code_uma)
