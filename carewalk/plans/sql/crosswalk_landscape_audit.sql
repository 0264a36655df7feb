WITH listed AS (SELECT year(snapshot_date)::INT AS from_year, contract_id, plan_id FROM plan_landscape),
listed_next AS (SELECT from_year - 1 AS from_year, contract_id, plan_id FROM listed),
old_plans AS (SELECT from_year, previous_contract_id, previous_plan_id FROM plan_crosswalk),
new_plans AS (SELECT from_year, current_contract_id, current_plan_id FROM plan_crosswalk),
ended AS (
    SELECT from_year, previous_contract_id, previous_plan_id
    FROM plan_crosswalk WHERE status = 'Terminated/Non-renewed Contract'
)
FROM (
    SELECT *, 'unmapped' AS finding FROM (FROM listed EXCEPT FROM old_plans)
    UNION ALL SELECT *, 'no_origin' FROM (FROM listed_next EXCEPT FROM new_plans)
    UNION ALL SELECT *, 'old_unlisted' FROM (FROM old_plans EXCEPT FROM listed)
    UNION ALL SELECT *, 'new_unlisted' FROM (FROM new_plans EXCEPT FROM listed_next)
    UNION ALL SELECT *, 'terminated_but_listed' FROM (FROM ended INTERSECT FROM listed_next)
)
WHERE contract_id IS NOT NULL AND plan_id IS NOT NULL AND from_year IN (
    SELECT from_year FROM listed INTERSECT SELECT from_year FROM listed_next INTERSECT SELECT from_year FROM old_plans
)
