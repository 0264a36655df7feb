-- uses: latest_enrollment, counted_links
SELECT cid_next, pid_next, state_code AS state,
       sum(coalesce(enrollment, 0) / coalesce(n_successors, 1)) AS members,
       coalesce(sum(enrollment / n_successors) FILTER (cid_next <> cid_curr OR pid_next <> pid_curr), 0)
           AS moved_members
FROM latest_enrollment LEFT JOIN (FROM counted_links WHERE from_year = 2024) USING (cid_curr, pid_curr)
GROUP BY cid_next, pid_next, state_code
