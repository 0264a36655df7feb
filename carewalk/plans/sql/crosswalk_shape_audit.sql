-- uses: counted_links
WITH plans AS (
    SELECT from_year, previous_contract_id AS cid_curr, previous_plan_id AS pid_curr,
           coalesce(bool_or(status = 'Terminated/Non-renewed Contract'), false) AS marked_terminated
    FROM plan_crosswalk
    WHERE previous_contract_id IS NOT NULL AND previous_plan_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT *, count(*) OVER (PARTITION BY from_year, cid_next, pid_next) AS n_predecessors FROM counted_links
)
SELECT DISTINCT from_year, cid_curr, pid_curr, coalesce(links.n_successors, 0) AS n_successors,
       CASE WHEN cid_next IS NULL THEN 'ended' WHEN links.n_successors > 1 THEN 'split'
            WHEN n_predecessors > 1 THEN 'merged'
            WHEN cid_next <> cid_curr OR pid_next <> pid_curr THEN 'renumbered' ELSE 'continued' END AS shape,
       marked_terminated
FROM plans LEFT JOIN links USING (from_year, cid_curr, pid_curr)
