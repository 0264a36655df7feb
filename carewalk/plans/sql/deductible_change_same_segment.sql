-- uses: latest_study_members AS members, deductible_changes, listings
WITH ranges AS (
    SELECT state, county, min(dd) AS low, max(dd) AS high FROM listings WHERE plan_year = 2025 GROUP BY ALL
), segmented AS (
    SELECT *, CASE WHEN plan_type = 'Medicare Prescription Drug Plan' THEN 'pdp' ELSE 'other' END AS segment
    FROM deductible_changes
)
SELECT s.state, segment,
       sum((if(displaced, high, dd_next_max) - dd_curr) * enrollment) / nullif(sum(enrollment), 0) AS avg_change_max,
       sum((if(displaced, low, dd_next_min) - dd_curr) * enrollment) / nullif(sum(enrollment), 0) AS avg_change_min,
       sum(enrollment)::BIGINT AS members
FROM segmented s
LEFT JOIN ranges r ON r.state = s.state AND r.county = if(segment = 'pdp', 'All Counties', s.county)
GROUP BY ALL
