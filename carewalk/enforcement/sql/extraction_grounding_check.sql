-- uses: good_records
WITH pages AS (
    SELECT *, lower(concat(title, E'\n', content)) AS text,
           [regexp_replace(figure, '[^\d.]', '', 'g')::DOUBLE * if(figure LIKE '% million', 1000000, 1)
            FOR figure IN regexp_extract_all(text, '\$\d[\d,]*(\.\d+)?( million)?')] AS figures
    FROM good_records
)
SELECT page_url, len(subjects)::INT AS n_subjects,
       len([s FOR s IN subjects IF contains(text, s)])::INT AS n_subjects_found,
       contains(text, nullif(lower(trim(location_city, ' ')), '')) AS city_found,
       CASE WHEN settlement_amount IS NOT NULL
            THEN len([f FOR f IN figures IF abs(f - settlement_amount) <= 0.05 * settlement_amount]) > 0
       END AS settlement_found,
       CASE WHEN restitution_amount IS NOT NULL
            THEN len([f FOR f IN figures IF abs(f - restitution_amount) <= 0.05 * restitution_amount]) > 0
       END AS restitution_found
FROM pages
