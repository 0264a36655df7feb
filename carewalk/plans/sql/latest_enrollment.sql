SELECT snapshot_date, contract_id AS cid_curr, plan_id AS pid_curr, e.state AS state_code,
       coalesce(s.state_name, 'Unknown') AS state, county, plan_type, offers_part_d,
       parent_organization, organization_marketing_name, enrollment
FROM plan_enrollment e LEFT JOIN state_codes s ON s.state_code = e.state
WHERE snapshot_date = (SELECT max(snapshot_date) FROM plan_enrollment)
