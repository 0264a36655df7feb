SELECT *, row_number() OVER (ORDER BY page_url) - 1 AS article_id
FROM (FROM enforcement_articles QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC) = 1)
