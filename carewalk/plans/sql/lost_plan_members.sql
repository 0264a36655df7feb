-- uses: latest_enrollment, counted_links, listings
WITH flagged AS (
    SELECT *,
           NOT EXISTS (FROM counted_links WHERE from_year = 2024 AND cid_curr = m.cid_curr AND pid_curr = m.pid_curr)
           AND NOT EXISTS (FROM listings WHERE plan_year = 2025 AND contract_id = m.cid_curr AND plan_id = m.pid_curr)
               AS lost
    FROM latest_enrollment m
    WHERE cid_curr IS NOT NULL AND pid_curr IS NOT NULL
)
SELECT state, parent_organization, coalesce(sum(enrollment), 0)::BIGINT AS members,
       coalesce(sum(enrollment) FILTER (lost), 0)::BIGINT AS lost_members,
       count(*) FILTER (lost AND enrollment IS NULL) AS hidden_lost_rows,
       lost_members / nullif(members, 0) AS lost_share
FROM flagged
GROUP BY state, parent_organization
