-- uses: settled_cells
WITH months AS (
    SELECT contract_id, plan_id, snapshot_date, coalesce(sum(enrollment), 0)::BIGINT AS members,
           count(*) AS n_counties, count(*) - count(enrollment) AS hidden_counties,
           dense_rank() OVER (ORDER BY snapshot_date) AS number
    FROM settled_cells
    GROUP BY contract_id, plan_id, snapshot_date
)
SELECT m.* EXCLUDE (number), m.members - p.members AS month_change, m.members - y.members AS year_change
FROM months m
LEFT JOIN months p ON p.contract_id = m.contract_id AND p.plan_id = m.plan_id AND p.number = m.number - 1
LEFT JOIN months y ON y.contract_id = m.contract_id AND y.plan_id = m.plan_id
                  AND y.snapshot_date = m.snapshot_date - INTERVAL 1 YEAR
                  AND day(y.snapshot_date) = day(m.snapshot_date)
