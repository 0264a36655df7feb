-- uses: latest_enrollment, counted_links, listings
WITH moves AS (
    SELECT m.*, n_successors,
           EXISTS (FROM listings l WHERE plan_year = 2025 AND contract_id = cid_next AND plan_id = pid_next
                                     AND l.state = m.state AND l.county IN (m.county, 'All Counties')) AS offered
    FROM (SELECT state, county, cid_curr, pid_curr, coalesce(sum(enrollment), 0)::BIGINT AS members
          FROM latest_enrollment GROUP BY ALL) m
    JOIN (FROM counted_links WHERE from_year = 2024) USING (cid_curr, pid_curr)
    WHERE EXISTS (FROM listings l WHERE plan_year = 2024 AND contract_id = m.cid_curr AND plan_id = m.pid_curr
                                    AND l.state = m.state AND l.county = m.county)
)
SELECT state, county, cid_curr, pid_curr, n_successors, members
FROM moves
GROUP BY ALL
HAVING NOT bool_or(offered)
