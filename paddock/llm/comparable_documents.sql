-- Each id that names exactly one text, with that text.
SELECT doc_id, min(coalesce(text, '')) AS text
FROM documents
WHERE doc_id IS NOT NULL
GROUP BY doc_id
HAVING count(DISTINCT coalesce(text, '')) = 1
