SELECT DISTINCT previous_contract_id AS cid_curr, previous_plan_id AS pid_curr, true AS terminated
FROM plan_crosswalk
WHERE from_year = 2024 AND status = 'Terminated/Non-renewed Contract'
