-- What a result update can change about a deliverable finisher.
SELECT race_code_uma_jvd, finish AS kakutei_chakujun_num, bataiju_zensou, runner_results.*
FROM finisher JOIN runner_results USING (race_code_uma) JOIN $query(features/previous_entries) USING (race_code_uma)
WHERE race_code_uma_jvd IS NOT NULL AND post_time IS NOT NULL
