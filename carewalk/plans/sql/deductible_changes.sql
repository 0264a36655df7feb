-- Expects a table `members`, each row with its `study_year`.
-- uses: crosswalk_dedup, listings
WITH statewide AS (
    FROM listings WHERE county = CASE WHEN plan_year <= 2024 THEN '(All Counties)' ELSE 'All Counties' END
), county_range AS (
    SELECT plan_year, state, county, min(dd) AS low, max(dd) AS high FROM listings GROUP BY ALL
), state_range AS (
    SELECT plan_year, state, min(dd) AS low, max(dd) AS high FROM listings GROUP BY ALL
)
SELECT m.*, x.cw_status,
       coalesce(x.cw_status = 'Terminated/Non-renewed Contract', true) AS displaced,
       coalesce(a.dd, b.dd) AS dd_curr,
       CASE WHEN displaced THEN coalesce(cr.high, sr.high) ELSE coalesce(c.dd, d.dd) END AS dd_next_max,
       CASE WHEN displaced THEN coalesce(cr.low, sr.low) ELSE coalesce(c.dd, d.dd) END AS dd_next_min,
       dd_next_max - dd_curr AS dd_diff_max,
       dd_next_min - dd_curr AS dd_diff_min,
       dd_diff_max * enrollment AS wt_dd_diff_max,
       dd_diff_min * enrollment AS wt_dd_diff_min
FROM members m
LEFT JOIN crosswalk_dedup x ON x.from_year = m.study_year AND x.cid_curr = m.cid_curr AND x.pid_curr = m.pid_curr
LEFT JOIN listings a ON a.plan_year = m.study_year AND a.state = m.state AND a.county = m.county
                    AND a.contract_id = m.cid_curr AND a.plan_id = m.pid_curr
LEFT JOIN statewide b ON b.plan_year = m.study_year AND b.state = m.state
                     AND b.contract_id = m.cid_curr AND b.plan_id = m.pid_curr
LEFT JOIN listings c ON c.plan_year = m.study_year + 1 AND c.state = m.state AND c.county = m.county
                    AND c.contract_id = x.cid_next AND c.plan_id = x.pid_next
LEFT JOIN statewide d ON d.plan_year = m.study_year + 1 AND d.state = m.state
                     AND d.contract_id = x.cid_next AND d.plan_id = x.pid_next
LEFT JOIN county_range cr ON cr.plan_year = m.study_year + 1 AND cr.state = m.state AND cr.county = m.county
LEFT JOIN state_range sr ON sr.plan_year = m.study_year + 1 AND sr.state = m.state
