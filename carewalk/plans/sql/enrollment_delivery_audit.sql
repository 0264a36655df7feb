-- uses: settled_cells
WITH delivered AS (
    SELECT snapshot_date, count(*) AS n_rows,
           count(*) FILTER (contract_id IS NULL OR plan_id IS NULL OR state IS NULL OR county IS NULL) AS keyless_rows,
           count(*) FILTER (date_trunc('month', loaded_at) > snapshot_date) AS late_rows,
           coalesce(sum(enrollment), 0)::BIGINT AS raw_members
    FROM plan_enrollment GROUP BY snapshot_date
), settled AS (
    SELECT snapshot_date, count(*) AS n_cells, sum(enrollment) AS members FROM settled_cells GROUP BY snapshot_date
)
SELECT snapshot_date, n_rows, keyless_rows, late_rows, n_rows - keyless_rows - coalesce(n_cells, 0) AS repeated_rows,
       raw_members, coalesce(members, 0)::BIGINT AS settled_members
FROM delivered LEFT JOIN settled USING (snapshot_date)
