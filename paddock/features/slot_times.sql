-- Every workout slot with its times as the slot columns and the workout table report them.
SELECT *, $decimal("8f") AS "8f_float", $decimal("7f") AS "7f_float", $decimal("6f") AS "6f_float",
    $decimal("5f") AS "5f_float", $decimal("4f") AS "4f_float", $decimal("3f") AS "3f_float",
    if(pool, NULL, round(if(hill, 2 * r4 - r5, 2 * r3 - r4), 1)) AS "2f_float",
    if(pool, NULL, r1) AS "1f_float"
FROM (
    SELECT * REPLACE (
            if(hill OR pool, NULL, "8f") AS "8f", if(hill OR pool, NULL, "7f") AS "7f",
            if(hill OR pool, NULL, "6f") AS "6f", if(pool, NULL, "5f") AS "5f", if(pool, NULL, "4f") AS "4f",
            if(hill, "4f", if(pool, NULL, "3f")) AS "3f"
        ),
        if(hill OR pool, "6f", NULL) AS hanro_pool_kaisu,
        if(flag = '1', 'はい', 'いいえ') AS flag_label,
        concat(basho, course) AS basho_course_label
    FROM workout
)
