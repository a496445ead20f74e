-- The exact similarity of all documents that share a shingle, and the least id that each can reach by links.
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM $query(llm/comparable_documents)
),
distinct_shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
),
shingles AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM distinct_shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM links
    UNION
    SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, coalesce(root, doc_id) AS class_id, coalesce(n_links, 0) AS n_links
FROM documents
LEFT JOIN (SELECT doc_id, min(root) AS root FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
