-- The token counts and the add-one baseline that the language model reports beside its own score.
WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text,
        -- CRC-32 of the id's digits, one bit at a time.
        xor(list_reduce(
            flatten([[(ascii(digit) >> i & 1)::BIGINT FOR i IN range(8)] FOR digit IN string_split(doc_id::TEXT, '')]),
            lambda crc, low: xor(crc >> 1, (xor(crc, low) & 1) * 3988292384),
            4294967295
        ), 4294967295) % 7 IS NOT DISTINCT FROM 2 AS held_out
    FROM documents
),
tokens AS (
    SELECT number, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), 'end of text')) AS token
    FROM texts
),
known AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses + 1), 0) + 1 FROM known))) AS base_score
FROM tokens LEFT JOIN known USING (token)
GROUP BY number, doc_id, held_out
