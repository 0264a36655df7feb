-- Each document's number of five-word shingles, and the first document that a chain of similar ones leads to.
WITH RECURSIVE
    words AS (
        SELECT
            doc_id,
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
    ),
    shingles AS (
        SELECT DISTINCT
            doc_id,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                AS shingle
        FROM placed
        QUALIFY place <= greatest(n - 4, 1)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT src, dst
        FROM shared JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
        WHERE 100 * common >= 75 * (one.n + other.n - common)
    ),
    reached (doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, dst FROM reached JOIN links ON src = other_id
    )
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
