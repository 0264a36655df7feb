-- uses: numbered_pages
SELECT page_url, article_id, concat('article_id: ', article_id, E'\n\n', title, E'\n', content, E'\n') AS document,
       E'Fill in one JSON object, in the schema of the system prompt, from the notice below.\n\n' || document AS prompt
FROM numbered_pages
