-- The rows that are clustered, without their cluster.
FROM (
    SELECT race_code_uma, round(r5 - r4, 1) AS lap4, round(r4 - r3, 1) AS lap3, round(r3 - r1, 1) AS lap2,
        round(r1, 1) AS lap1
    FROM runner WHERE hill
)
WHERE COLUMNS('lap') BETWEEN 10 AND 20
