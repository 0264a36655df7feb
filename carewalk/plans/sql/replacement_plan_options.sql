-- uses: latest_enrollment, terminated_plans, listings
WITH displaced AS (
    SELECT state, county, cid_curr, pid_curr,
           if(bool_or(plan_type = 'Medicare Prescription Drug Plan'), 'All Counties', county) AS market
    FROM latest_enrollment JOIN terminated_plans USING (cid_curr, pid_curr)
    WHERE county IS NOT NULL
    GROUP BY state, county, cid_curr, pid_curr
), candidates AS (
    SELECT d.state, d.county, cid_curr, pid_curr, contract_id AS cid_next, plan_id AS pid_next, min(dd) AS dd_next
    FROM displaced d JOIN listings l ON plan_year = 2025 AND l.state = d.state AND l.county = d.market
    WHERE contract_id IS NOT NULL AND plan_id IS NOT NULL AND dd IS NOT NULL
      AND (contract_id <> cid_curr OR plan_id <> pid_curr)
    GROUP BY ALL
)
SELECT state, county, cid_curr, pid_curr,
       (row_number() OVER (PARTITION BY state, county, cid_curr, pid_curr ORDER BY dd_next, cid_next, pid_next))::INT
           AS position,
       cid_next, pid_next, dd_next
FROM candidates
QUALIFY position <= 3
