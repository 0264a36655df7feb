-- uses: crosswalk_dedup, counted_links
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY plan_year, contract_id, plan_id) AS id
    FROM (SELECT from_year AS plan_year, cid_curr AS contract_id, pid_curr AS plan_id FROM crosswalk_dedup
          UNION SELECT from_year + 1, cid_next, pid_next FROM crosswalk_dedup)
    WHERE contract_id IS NOT NULL AND plan_id IS NOT NULL
), ties AS (
    SELECT unnest([a.id, b.id]) AS here, unnest([b.id, a.id]) AS there
    FROM counted_links
    JOIN nodes a ON a.plan_year = from_year AND a.contract_id = cid_curr AND a.plan_id = pid_curr
    JOIN nodes b ON b.plan_year = from_year + 1 AND b.contract_id = cid_next AND b.plan_id = pid_next
), reached AS (
    SELECT id, id AS origin FROM nodes
    UNION
    SELECT there, origin FROM reached JOIN ties ON here = id WHERE origin < there
)
SELECT n.plan_year, n.contract_id, n.plan_id, f.plan_year AS first_year, f.contract_id AS first_contract_id,
       f.plan_id AS first_plan_id, count(*) OVER (PARTITION BY f.id) AS family_size
FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id) r
JOIN nodes n ON n.id = r.id JOIN nodes f ON f.id = r.origin
