-- DuckDB's parser also takes trailing commas, NaN and Infinity, so these are sought outside the strings.
WITH sliced AS (
    SELECT DISTINCT reply_id, page_url, reply, nullif(regexp_extract(reply, '(?s)\{.*\}'), '') AS json_text
    FROM model_replies
)
SELECT reply_id, page_url, json_text,
       CASE WHEN reply IS NULL THEN 'call_failed'
            WHEN json_text IS NULL THEN 'no_json'
            WHEN NOT json_valid(json_text)
              OR regexp_matches(regexp_replace(json_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN 'bad_json' END AS error,
       len(list_distinct(json_keys(CASE WHEN error IS NULL THEN json_text END)))::INT AS n_keys
FROM sliced
