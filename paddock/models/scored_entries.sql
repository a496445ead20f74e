-- The rows that the win model scores, without their probability.
SELECT race_code_uma, race_code, (finish = 1) IS TRUE AS won FROM runner WHERE race_day >= '2024-01-01'
