-- uses: triaged_replies
WITH calls AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN error
                WHEN page_url NOT IN (SELECT page_url FROM enforcement_articles) THEN 'unknown_page'
                WHEN row_number() OVER (PARTITION BY page_url, error ORDER BY received_at DESC, reply_id DESC) = 1
                    THEN 'in_use'
                ELSE 'superseded' END AS outcome
    FROM triaged_replies
)
SELECT outcome, count(*) AS n_calls, coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(cached_tokens), 0)::BIGINT AS cached_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM calls
GROUP BY outcome
