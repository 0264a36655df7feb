-- uses: good_records, latest_enrollment
WITH parents AS (
    SELECT parent_organization, coalesce(sum(enrollment), 0)::BIGINT AS members,
           list(DISTINCT lower(trim(organization_marketing_name, ' '))) || [lower(trim(parent_organization, ' '))]
               AS names
    FROM latest_enrollment
    WHERE parent_organization IS NOT NULL
    GROUP BY parent_organization
)
SELECT parent_organization, members, count(*) AS n_articles, sum(amount) AS total_amount,
       max(resolution_date) AS last_resolution_date
FROM parents JOIN good_records ON list_has_any(names, subjects)
GROUP BY parent_organization, members
