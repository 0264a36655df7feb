-- uses: good_records
WITH pages AS (
    SELECT page_url, amount,
           list_distinct([nullif(lower(trim(item, ' ')), '') FOR item IN violation_types]) AS violations,
           list_distinct([nullif(lower(trim(item, ' ')), '') FOR item IN affected_programs]) AS programs
    FROM good_records
), pairs AS (
    SELECT violation, program, amount,
           count(DISTINCT page_url) OVER () AS all_pages,
           count(DISTINCT page_url) OVER (PARTITION BY violation) AS with_violation,
           count(DISTINCT page_url) OVER (PARTITION BY program) AS with_program
    FROM pages, unnest(violations) v(violation), unnest(programs) p(program)
)
SELECT violation, program, count(*) AS n_articles, sum(amount) AS total_amount,
       count(*) * all_pages / (with_violation * with_program) AS lift
FROM pairs
GROUP BY violation, program, all_pages, with_violation, with_program
