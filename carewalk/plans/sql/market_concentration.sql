-- uses: latest_enrollment, terminated_plans
WITH parents AS (
    SELECT state, county, parent_organization, sum(enrollment) AS size_now,
           sum(enrollment) FILTER (terminated IS NULL) AS size_after
    FROM latest_enrollment LEFT JOIN terminated_plans USING (cid_curr, pid_curr)
    WHERE enrollment > 0 AND county IS NOT NULL AND parent_organization IS NOT NULL AND state <> 'Unknown'
      AND plan_type <> 'Medicare Prescription Drug Plan'
    GROUP BY ALL
), shares AS (
    SELECT *, size_now / sum(size_now) OVER market AS share_now, size_after / sum(size_after) OVER market AS share_after
    FROM parents WINDOW market AS (PARTITION BY state, county)
)
SELECT state, county, sum(size_now)::BIGINT AS members, count(*) AS n_parents, sum(share_now ** 2) AS hhi,
       first(parent_organization ORDER BY size_now DESC, parent_organization) AS top_parent,
       count(size_after) AS n_parents_after, sum(share_after ** 2) AS hhi_after
FROM shares
GROUP BY state, county
