-- Each page's payload, and the page that holds it in the archives if that is another one.
SELECT
    page_id,
    payload_bytes,
    sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, last_page_id, NULL) AS refers_to
FROM (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        strlen(payload) AS payload_bytes,
        max(page_id) OVER (PARTITION BY payload) AS last_page_id,
        payload_bytes >= 1000 AND page_id < last_page_id AS is_revisit
    FROM pages
)
