-- An object keeps its keys in written order here, which is sorted order only for objects of one key.
-- uses: reply_json_triage, reply_values
WITH texts AS (
    SELECT reply_id, field,
           CASE WHEN type = 'ARRAY' THEN coalesce(array_to_string(
                    [item ->> '$' FOR item IN json_extract(value, '$[*]')
                     IF item::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')], '; '), '')
                ELSE value ->> '$' END AS text,
           CASE WHEN type = 'ARRAY' THEN value ->> '$[*]' WHEN type <> 'NULL' THEN [value ->> '$'] END AS items
    FROM reply_values
)
SELECT reply_id,
       max(text) FILTER (field = 'case_status') AS case_status,
       max(text) FILTER (field = 'subject_name') AS subject_name,
       max(text) FILTER (field = 'subject_type') AS subject_type,
       max(text) FILTER (field = 'subject_role') AS subject_role,
       max(text) FILTER (field = 'location_city') AS location_city,
       max(text) FILTER (field = 'location_state') AS location_state,
       max(text) FILTER (field = 'resolution_type') AS resolution_type,
       max(text) FILTER (field = 'prison_term') AS prison_term,
       max(text) FILTER (field = 'probation_term') AS probation_term,
       max(text) FILTER (field = 'victim_type') AS victim_type,
       max(items) FILTER (field = 'violation_types') AS violation_types,
       max(items) FILTER (field = 'affected_programs') AS affected_programs
FROM reply_json_triage LEFT JOIN texts USING (reply_id)
WHERE error IS NULL
GROUP BY reply_id
