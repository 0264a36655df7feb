-- uses: good_records
SELECT subject, page_url, (row_number() OVER timeline)::INT AS step, resolution_date, case_status,
       lag(case_status) OVER timeline AS previous_status,
       (resolution_date - lag(resolution_date) OVER timeline)::INT AS days_since_previous
FROM (SELECT *, unnest(subjects) AS subject FROM good_records WHERE resolution_date IS NOT NULL)
WINDOW timeline AS (PARTITION BY subject ORDER BY resolution_date, page_url)
QUALIFY count(*) OVER (PARTITION BY subject) > 1
