-- uses: listings
SELECT plan_year, state, county, contract_id, plan_id, count(*) AS n_rows, min(dd) AS dd_min, max(dd) AS dd_max,
       count(DISTINCT [dd]) > 1 AS conflicting
FROM listings
WHERE state IS NOT NULL AND county IS NOT NULL AND contract_id IS NOT NULL AND plan_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
