-- uses: reply_json_triage, cleaned_replies
WITH fields AS (
    SELECT unnest(['case_status', 'subject_name', 'subject_type', 'subject_role', 'location_city', 'location_state',
                   'resolution_type', 'prison_term', 'probation_term', 'victim_type', 'settlement_amount',
                   'restitution_amount', 'victims_affected', 'violation_start_date', 'violation_end_date',
                   'resolution_date']) AS field
), cells AS (
    SELECT page_url, e.key AS field, coalesce(e.value::VARCHAR, 'null') AS cell
    FROM cleaned_replies c JOIN reply_json_triage USING (reply_id), json_each(to_json(c)) e
), pages AS (
    SELECT field, page_url, count(DISTINCT cell) = 1 AS agrees, bool_and(cell = 'null') AS all_null
    FROM cells GROUP BY ALL HAVING count(*) > 1
)
SELECT field, count(page_url) AS n_pages, count(*) FILTER (agrees) AS n_agree, count(*) FILTER (all_null) AS n_all_null,
       n_agree / nullif(n_pages, 0) AS agreement
FROM fields LEFT JOIN pages USING (field)
GROUP BY field
