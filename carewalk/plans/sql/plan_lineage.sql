-- uses: counted_links
WITH RECURSIVE routes AS (
    SELECT DISTINCT from_year AS start_year, previous_contract_id AS contract_id, previous_plan_id AS plan_id,
           from_year AS end_year, previous_contract_id AS end_contract_id, previous_plan_id AS end_plan_id,
           1::DOUBLE AS share
    FROM plan_crosswalk
    WHERE previous_contract_id IS NOT NULL AND previous_plan_id IS NOT NULL
    UNION ALL
    SELECT start_year, contract_id, plan_id, end_year + 1, cid_next, pid_next, share / n_successors
    FROM routes JOIN counted_links ON from_year = end_year AND cid_curr = end_contract_id AND pid_curr = end_plan_id
)
SELECT start_year, contract_id, plan_id, end_year, end_contract_id, end_plan_id, sum(share) AS share,
       end_year > (SELECT max(from_year) FROM plan_crosswalk) AS survived
FROM routes ANTI JOIN counted_links ON from_year = end_year AND cid_curr = end_contract_id AND pid_curr = end_plan_id
GROUP BY start_year, contract_id, plan_id, end_year, end_contract_id, end_plan_id
