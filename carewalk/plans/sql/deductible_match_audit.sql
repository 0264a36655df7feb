-- uses: latest_study_members, listings
WITH outcomes AS (
    SELECT m.state, m.enrollment,
           CASE WHEN m.state = 'Unknown' THEN 'unknown_state'
                WHEN count(dd) FILTER (plan_year = 2024 AND l.state = m.state AND l.county = m.county) > 0
                    THEN 'county'
                WHEN count(dd) FILTER (plan_year = 2024 AND l.state = m.state AND l.county = '(All Counties)') > 0
                    THEN 'statewide'
                WHEN bool_or(plan_year = 2024 AND l.state = m.state AND l.county IN (m.county, '(All Counties)'))
                    THEN 'no_deductible'
                WHEN bool_or(plan_year = 2024) THEN 'listed_elsewhere'
                WHEN bool_or(plan_year = 2025) THEN 'next_year_only'
                ELSE 'unlisted' END AS outcome
    FROM latest_study_members m LEFT JOIN listings l ON l.contract_id = m.cid_curr AND l.plan_id = m.pid_curr
    GROUP BY m.source_row, m.state, m.enrollment
)
SELECT state, outcome, count(*) AS n_rows, coalesce(sum(enrollment), 0)::BIGINT AS members
FROM outcomes
GROUP BY ALL
