-- The secrets known by their look. A match ends after all matches and gaps up to it.
WITH
texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text FROM documents),
searches AS (
    SELECT number, text, unnest([1, 2, 3]) AS rank, unnest(['assign', 'access', 'hex']) AS kind,
        unnest([8, 16, 32]) AS min_chars,
        unnest([
            '(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
            '(AKIA[A-Z0-9]+)',
            '([0-9a-f]+)'
        ]) AS pattern
    FROM texts
),
matches AS (
    SELECT number, rank, kind, min_chars, unnest(regexp_extract_all(text, pattern)) AS whole,
        unnest(regexp_extract_all(text, pattern, 1)) AS secret,
        unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place
    FROM (SELECT *, regexp_split_to_array(text, pattern) AS gaps FROM searches)
),
spans AS (
    SELECT number, rank, kind, sum(length(gap || whole)) OVER (PARTITION BY number, kind ORDER BY place) AS stop,
        stop - length(whole) AS start
    FROM matches
    QUALIFY length(secret) >= min_chars
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), '')) AS base_sha256
FROM texts LEFT JOIN spans USING (number)
GROUP BY number, doc_id
