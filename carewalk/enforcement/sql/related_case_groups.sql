-- uses: good_records
WITH RECURSIVE mentions AS (
    SELECT page_url, unnest(subjects) AS subject FROM good_records
), ties AS (
    SELECT unnest([page_url, hub]) AS here, unnest([hub, page_url]) AS there
    FROM (SELECT page_url, min(page_url) OVER (PARTITION BY subject) AS hub FROM mentions)
), reached AS (
    SELECT page_url, page_url AS origin FROM good_records
    UNION
    SELECT there, origin FROM reached JOIN ties ON here = page_url WHERE origin < there
), labels AS (
    SELECT page_url, min(origin) AS group_url FROM reached GROUP BY page_url
)
SELECT page_url, group_url, n_pages, n_subjects
FROM labels JOIN (SELECT group_url, count(DISTINCT page_url) AS n_pages, count(DISTINCT subject) AS n_subjects
                  FROM labels LEFT JOIN mentions USING (page_url) GROUP BY group_url) USING (group_url)
