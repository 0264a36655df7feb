-- uses: triaged_replies
WITH logged AS (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY received_at, reply_id) AS attempt FROM triaged_replies
), pages AS (
    SELECT page_url, least(min(attempt) FILTER (error IS NULL), 3)::INT AS attempts
    FROM enforcement_articles LEFT JOIN logged USING (page_url)
    GROUP BY page_url
)
SELECT p.page_url, attempts, reply_id, reply, if(reply_id IS NULL, 'call_failed', error) AS error,
       (SELECT coalesce(sum(c.output_tokens), 0)::BIGINT FROM logged c
        WHERE c.page_url = p.page_url AND c.attempt <= attempts) AS output_tokens
FROM pages p LEFT JOIN logged l ON l.page_url = p.page_url AND l.attempt = attempts
