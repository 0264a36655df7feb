SELECT * REPLACE (upper(trim(state, ' ')) AS state,
                  if(regexp_full_match(plan_id, '\d\d?'), lpad(plan_id, 3, '0'), plan_id) AS plan_id)
FROM main.plan_enrollment
WHERE snapshot_date = (SELECT max(snapshot_date) FROM main.plan_enrollment)
