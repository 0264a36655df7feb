-- uses: latest_enrollment, crosswalk_dedup
SELECT plan_type, cw_status, sum(enrollment)::BIGINT AS count
FROM latest_enrollment LEFT JOIN (FROM crosswalk_dedup WHERE from_year = 2024) USING (cid_curr, pid_curr)
GROUP BY ALL
