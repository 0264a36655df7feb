-- uses: settled_cells, counted_links
WITH plans AS (
    SELECT snapshot_date, contract_id, plan_id, coalesce(sum(enrollment), 0)::BIGINT AS members
    FROM settled_cells GROUP BY ALL
), received AS (
    SELECT cid_next AS contract_id, pid_next AS plan_id, count(*) AS sources, sum(members / n_successors) AS amount
    FROM plans JOIN counted_links ON from_year = 2023 AND cid_curr = contract_id AND pid_curr = plan_id
    WHERE snapshot_date = DATE '2023-12-01'
    GROUP BY cid_next, pid_next
)
SELECT contract_id, plan_id, coalesce(sources, 0) AS n_predecessors, coalesce(amount, 0) AS projected,
       coalesce(members, 0) AS actual, actual / nullif(projected, 0) AS ratio
FROM received FULL JOIN (FROM plans WHERE snapshot_date = DATE '2024-01-01') USING (contract_id, plan_id)
