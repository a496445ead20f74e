-- The default quality rules, with a row for every line and every window of three words.
WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
filled_lines AS (
    SELECT number, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        len([part FOR part IN string_split(rtrim(line, chr(13)), ' ')[2:] IF part ~ '[|>»›·•/]']) AS separators,
        length(line) - length(regexp_replace(line, '[#*$%&|<>!?~^=_]{2,}', '', 'g')) AS stray
    FROM (SELECT number, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE n_words > 0
),
judged AS (
    SELECT number, line, CASE
        WHEN separators >= 2 AND n_words - separators <= 3 * (separators + 1) THEN 'navigation'
        WHEN regexp_full_match(lower(line), '\PL*(home|menu|next|previous|back|back to top|skip to content|read more'
            || '|share|log in|login|sign in|sign up|contact us|about us|search)\PL*') THEN 'navigation'
        WHEN length(line) <= 200 AND regexp_matches(lower(line), 'all rights reserved|cookie policy|uses cookies'
            || '|use cookies|privacy policy|terms of use|terms of service|enable javascript'
            || '|subscribe to our newsletter|lorem ipsum') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]') THEN 'punctuation'
        WHEN 10 * stray > length(line) THEN 'punctuation'
    END AS failed
    FROM filled_lines
),
line_totals AS (
    SELECT number, count(line) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        coalesce(sum(length(line)) FILTER (failed IS NOT NULL), 0)::BIGINT AS lost_chars
    FROM texts LEFT JOIN judged USING (number)
    GROUP BY number
),
triples AS (
    SELECT number, place, string_agg(word, ' ') OVER three AS triple
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW three AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3
),
repeated AS (FROM triples QUALIFY count(*) OVER (PARTITION BY number, triple) > 1),
covered AS (SELECT DISTINCT number, unnest(range(place, place + 3)) AS place FROM repeated)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * lost_chars <= 30 * length(body) AS kept,
    line_totals.* EXCLUDE (number)
FROM texts
JOIN line_totals USING (number)
LEFT JOIN (SELECT number, count(*) AS n_covered FROM covered GROUP BY number) USING (number)
