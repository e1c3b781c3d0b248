-- Per document, the words in stretches of 50 that also stand elsewhere, and that stand earlier.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[i:i + 49], ' '))
            FOR i IN range(1, len(words) - 48)]) AS content
    FROM split
), repeated AS (
    SELECT doc_id, start,
        row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1 AS is_copy
    FROM stretches
    QUALIFY count(*) OVER (PARTITION BY content) > 1
), covered AS (
    SELECT doc_id, is_copy, unnest(range(start, start + 50)) AS word FROM repeated
)
SELECT doc_id, count(DISTINCT word) AS n_repeated,
    count(DISTINCT word) FILTER (is_copy) AS n_copied
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
