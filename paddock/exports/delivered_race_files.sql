SELECT *, printf('race_%s_%s%s.csv', min(race_code_jvd[:8]) OVER whole, max(race_code_jvd[:8]) OVER whole,
    if(count(*) OVER whole > 1000,
        printf('_part%03d', (row_number() OVER (whole ORDER BY race_code_jvd) + 999) // 1000), '')) AS file_name
FROM $query(exports/delivered_races) WINDOW whole AS (PARTITION BY run)
