WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words),
counted AS (SELECT *, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
judged AS (
    SELECT doc_id, word, position,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
