SELECT from_year, previous_contract_id AS cid_curr, previous_plan_id AS pid_curr,
       current_contract_id AS cid_next, current_plan_id AS pid_next,
       min(status) AS cw_status, count(*) AS n_rows, count(DISTINCT status) AS n_statuses
FROM plan_crosswalk
GROUP BY ALL
