SELECT snapshot_date, contract_id, plan_id, state, county, enrollment, loaded_at,
       min(loaded_at) OVER cell AS first_loaded_at
FROM plan_enrollment
WHERE contract_id IS NOT NULL AND plan_id IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
WINDOW cell AS (PARTITION BY snapshot_date, contract_id, plan_id, state, county)
QUALIFY row_number() OVER (cell ORDER BY loaded_at DESC, enrollment DESC NULLS LAST) = 1
