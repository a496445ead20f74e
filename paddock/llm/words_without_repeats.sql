-- Every window of 20 words is spelled out, and all but the earliest of equal windows lose their words.
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM $query(llm/comparable_documents)
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage
    FROM places
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
),
later AS (FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS removed FROM later),
cleaned AS (
    SELECT doc_id, count(removed) AS n_removed,
        coalesce(list(word ORDER BY place) FILTER (removed IS NULL), []) AS kept
    FROM places LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
),
repeats(doc_id, place, size, passage) AS (
    SELECT doc_id, place, 20, passage FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1
    UNION ALL
    SELECT a.doc_id, a.place, 2 * a.size, sha256(a.passage || ' ' || b.passage)
    FROM repeats a JOIN repeats b ON b.doc_id = a.doc_id AND b.place = a.place + a.size
    QUALIFY count(*) OVER (PARTITION BY a.passage, b.passage) > 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(array_to_string(coalesce(kept, words), ' '), '')) AS kept_sha256,
    coalesce(size, 0) AS longest_repeat
FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)
LEFT JOIN cleaned USING (doc_id)
LEFT JOIN (SELECT doc_id, max(size) AS size FROM repeats GROUP BY doc_id) USING (doc_id)
