-- uses: numbered_pages, triaged_replies
SELECT page_url, fetched_at, count(reply_id) AS attempts, last(error ORDER BY received_at, reply_id) AS last_error
FROM numbered_pages LEFT JOIN triaged_replies USING (page_url)
WHERE page_url NOT IN (SELECT page_url FROM triaged_replies WHERE error IS NULL)
GROUP BY page_url, fetched_at
