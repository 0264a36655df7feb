-- uses: good_records
WITH facilities AS (
    SELECT facility_name, regexp_replace(strip_accents(lower(facility_name)), '[^a-z0-9]', '', 'g') AS plain,
           count(*) AS n_providers, coalesce(sum(tot_mdcr_pymt_amt), 0)::DOUBLE AS total_paid
    FROM providers GROUP BY ALL
), mentions AS (
    SELECT DISTINCT page_url, resolution_date,
           regexp_replace(strip_accents(unnest(subjects)), '[^a-z0-9]', '', 'g') AS subject
    FROM good_records
), named AS (
    SELECT *, count(*) OVER (PARTITION BY subject) AS n_articles
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY resolution_date DESC NULLS LAST, page_url DESC) = 1
)
SELECT facility_name, subject, levenshtein(plain, subject)::INT AS distance, n_providers, total_paid, n_articles,
       page_url, resolution_date
FROM facilities, named
WHERE plain <> '' AND subject <> '' AND distance <= 1
