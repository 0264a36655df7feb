-- uses: reply_json_triage, reply_values
WITH asked AS (
    SELECT reply_id, true AS asked_for,
           unnest(['article_id', 'case_status', 'subject_name', 'subject_type', 'subject_role', 'location_city',
                   'location_state', 'settlement_amount', 'restitution_amount', 'violation_types',
                   'violation_start_date', 'violation_end_date', 'affected_programs', 'resolution_type',
                   'resolution_date', 'prison_term', 'probation_term', 'victims_affected', 'victim_type']) AS field
    FROM reply_json_triage WHERE error IS NULL
)
SELECT field,
       CASE WHEN type IS NULL THEN 'missing' WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type) ELSE 'number' END AS json_type,
       asked_for IS NOT NULL AS expected, count(*) AS n_replies,
       count(*) / (SELECT count(*) FROM reply_json_triage WHERE error IS NULL) AS share
FROM asked FULL JOIN reply_values USING (reply_id, field)
GROUP BY 1, 2, 3
