SELECT snapshot_date, year(snapshot_date) AS study_year, contract_id AS cid_curr, plan_id AS pid_curr,
       coalesce(s.state_name, 'Unknown') AS state, county, plan_type, enrollment
FROM plan_enrollment e LEFT JOIN state_codes s ON s.state_code = e.state
