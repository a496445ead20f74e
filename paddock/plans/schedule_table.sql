-- Without the audit stamps, like all statements for whole tables.
SELECT DISTINCT kaisai_nengappi AS id, kaisai_nengappi[:4] AS year, kaisai_nengappi[5:] AS month_day,
    race_day::TIMESTAMP AS period1_start, race_day + INTERVAL 86399 SECOND AS period2_end
FROM card WHERE race_day IS NOT NULL
