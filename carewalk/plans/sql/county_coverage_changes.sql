-- uses: listings
WITH counts AS (
    SELECT state, county, count(DISTINCT plan) AS plans_either,
           count(DISTINCT plan) FILTER (plan_year = 2024) AS plans_curr,
           count(DISTINCT plan) FILTER (plan_year = 2025) AS plans_next,
           count(DISTINCT plan) FILTER (plan_year = 2024 AND dd = 0) AS zero_plans_curr,
           count(DISTINCT plan) FILTER (plan_year = 2025 AND dd = 0) AS zero_plans_next
    FROM (SELECT *, [contract_id, plan_id] AS plan FROM listings)
    WHERE plan_year IN (2024, 2025) AND county NOT IN ('(All Counties)', 'All Counties')
      AND state IS NOT NULL AND contract_id IS NOT NULL AND plan_id IS NOT NULL
    GROUP BY ALL
)
SELECT state, county, plans_curr, plans_next, plans_either - plans_next AS plans_left,
       plans_either - plans_curr AS plans_entered, zero_plans_curr, zero_plans_next, plans_next = 0 AS uncovered
FROM counts
