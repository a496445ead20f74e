SELECT * FROM $query(plans/runner_table)
LEFT JOIN (
    SELECT * EXCLUDE (race_code, hasso_date, kaiji, nichiji, race_bango, race_bango_num, keibajo_code_jvd, keibajo_code)
    FROM $query(plans/race_table)
) USING (race_code_jvd)
WHERE kakutei_chakujun_num > 0
