-- uses: crosswalk_dedup
SELECT from_year, cid_curr, pid_curr, cid_next, pid_next,
       count(*) OVER (PARTITION BY from_year, cid_curr, pid_curr) AS n_successors
FROM crosswalk_dedup
WHERE cid_curr IS NOT NULL AND pid_curr IS NOT NULL AND cid_next IS NOT NULL AND pid_next IS NOT NULL
