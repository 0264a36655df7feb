-- uses: latest_study_members, county_name_reconciliation
SELECT m.* REPLACE (coalesce(landscape_county, m.county) AS county)
FROM latest_study_members m LEFT JOIN county_name_reconciliation r ON r.state = m.state AND r.county = m.county
