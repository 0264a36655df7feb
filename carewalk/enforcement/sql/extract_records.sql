-- uses: numbered_pages, triaged_replies, cleaned_replies, date_readings
WITH chosen AS (
    FROM triaged_replies
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY error IS NULL DESC, received_at DESC, reply_id DESC) = 1
)
SELECT page_url, title, content, fetched_at, article_id, case_status, subject_name, subject_type, subject_role,
       location_city, location_state, settlement_amount, restitution_amount, violation_types, violation_start_date,
       violation_end_date, affected_programs, resolution_type, reading AS resolution_date, prison_term,
       probation_term, victims_affected, victim_type, reply, if(reply_id IS NULL, 'call_failed', error) AS error
FROM numbered_pages p
LEFT JOIN chosen USING (page_url)
LEFT JOIN cleaned_replies USING (reply_id)
LEFT JOIN date_readings ON text = p.resolution_date
