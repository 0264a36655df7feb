-- uses: listings
SELECT 'county' AS level, state, county, min(dd) AS dd_min, max(dd) AS dd_max, count(dd) AS priced_rows
FROM listings WHERE plan_year = 2025 GROUP BY state, county
UNION ALL
SELECT 'state', state, NULL, min(dd), max(dd), count(dd) FROM listings WHERE plan_year = 2025 GROUP BY state
