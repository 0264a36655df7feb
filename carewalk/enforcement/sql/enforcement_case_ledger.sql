-- uses: good_records
SELECT min(page_url) AS case_url, names AS subjects, city, count(*) AS n_pages,
       min(resolution_date) AS first_date, max(resolution_date) AS last_date,
       first(case_status ORDER BY resolution_date DESC NULLS LAST, page_url DESC)
           FILTER (case_status <> '') AS case_status,
       max(settlement_amount) AS settlement_amount, max(restitution_amount) AS restitution_amount,
       max(victims_affected) AS victims_affected
FROM (SELECT *, list_sort(subjects) AS names, nullif(lower(trim(location_city, ' ')), '') AS city FROM good_records)
GROUP BY names, city, CASE WHEN len(names) = 0 OR city IS NULL THEN page_url END
