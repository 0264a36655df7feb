-- uses: extract_records
SELECT page_url, article_id, case_status, subject_name, settlement_amount, violation_types, resolution_date,
       reply, error
FROM extract_records
ORDER BY page_url
LIMIT 1
