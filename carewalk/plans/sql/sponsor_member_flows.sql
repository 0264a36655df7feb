-- uses: latest_enrollment, counted_links
WITH owners AS (
    SELECT cid_curr AS cid_next, parent_organization AS to_parent
    FROM latest_enrollment
    WHERE parent_organization IS NOT NULL
    GROUP BY cid_curr, parent_organization
    QUALIFY row_number() OVER (PARTITION BY cid_curr ORDER BY coalesce(sum(enrollment), 0) DESC, to_parent) = 1
)
SELECT parent_organization AS from_parent, to_parent,
       count(DISTINCT [cid_curr, pid_curr, cid_next, pid_next]) AS n_links,
       sum(coalesce(enrollment, 0) / n_successors) AS members
FROM latest_enrollment JOIN counted_links USING (cid_curr, pid_curr) LEFT JOIN owners USING (cid_next)
WHERE from_year = 2024 AND cid_next <> cid_curr
GROUP BY from_parent, to_parent
