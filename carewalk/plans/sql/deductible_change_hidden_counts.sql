-- uses: deductible_change_detail
WITH scenarios AS (
    SELECT hidden_as, dd_diff_max, dd_diff_min, if(state IS NULL, NULL, coalesce(enrollment, hidden_as)) AS weight
    FROM (VALUES (0), (1), (5), (10)) sizes(hidden_as) LEFT JOIN deductible_change_detail ON true
)
SELECT hidden_as,
       sum(dd_diff_max * weight) / nullif(sum(weight), 0) AS avg_change_max,
       sum(dd_diff_min * weight) / nullif(sum(weight), 0) AS avg_change_min,
       sum(weight)::BIGINT AS members
FROM scenarios
GROUP BY hidden_as
