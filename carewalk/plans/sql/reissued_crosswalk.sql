-- uses: accepted_crosswalk_lines
SELECT cid_curr AS previous_contract_id, pid_curr AS previous_plan_id, cid_next AS current_contract_id,
       pid_next AS current_plan_id, cw_status AS status, 2024 AS from_year
FROM accepted_crosswalk_lines
