WITH enrolled AS (
    SELECT state_name AS state, county FROM plan_enrollment JOIN state_codes ON state_code = state
    WHERE county IS NOT NULL
), listed AS (
    SELECT state, county FROM plan_landscape
    WHERE state IS NOT NULL AND county NOT IN ('(All Counties)', 'All Counties')
), unmatched AS (
    SELECT *, regexp_replace(regexp_replace(trim(strip_accents(lower(county)), ' '), ' county$', ''),
                             '[^a-z]', '', 'g') AS letters
    FROM (SELECT 'enrolled' AS side, * FROM (FROM enrolled EXCEPT FROM listed)
          UNION ALL SELECT 'listed', * FROM (FROM listed EXCEPT FROM enrolled))
)
SELECT e.state, e.county, l.county AS landscape_county, levenshtein(e.letters, l.letters)::INT AS distance
FROM (FROM unmatched WHERE side = 'enrolled') e
LEFT JOIN (FROM unmatched WHERE side = 'listed') l ON l.state = e.state AND levenshtein(e.letters, l.letters) <= 1
QUALIFY row_number() OVER (PARTITION BY e.state, e.county ORDER BY distance, l.county) = 1
