-- uses: latest_enrollment, terminated_plans
WITH counties AS (
    SELECT state, county, sum(enrollment)::BIGINT AS members,
           (sum(enrollment) FILTER (terminated))::BIGINT AS terminated_members,
           terminated_members / members AS terminated_share
    FROM latest_enrollment LEFT JOIN terminated_plans USING (cid_curr, pid_curr)
    WHERE county IS NOT NULL AND state <> 'Unknown'
    GROUP BY state, county
)
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY terminated_share DESC, terminated_members DESC, county))::INT
           AS position,
       county, members, terminated_members, terminated_share
FROM counties
WHERE members > 0 AND terminated_members > 0
QUALIFY position <= 10
