-- uses: numbered_pages, triaged_replies
WITH answered AS (
    FROM triaged_replies WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT a.page_url, reply_id, seen.fetched_at AS seen_fetched_at, latest.fetched_at AS latest_fetched_at,
       seen.title IS DISTINCT FROM latest.title AS title_changed,
       seen.content IS DISTINCT FROM latest.content AS content_changed
FROM answered a
ASOF JOIN enforcement_articles seen ON seen.page_url = a.page_url AND a.received_at >= seen.fetched_at
JOIN numbered_pages latest ON latest.page_url = a.page_url
WHERE title_changed OR content_changed
