-- uses: deductible_change_detail
WITH tagged AS (
    SELECT 'overall' AS cohort, * FROM deductible_change_detail
    UNION ALL SELECT 'non_pdp', * FROM deductible_change_detail WHERE plan_type <> 'Medicare Prescription Drug Plan'
    UNION ALL SELECT 'from_zero', * FROM deductible_change_detail WHERE dd_curr = 0
), totals AS (
    SELECT cohort, sum(wt_dd_diff_max) AS high, sum(wt_dd_diff_min) AS low,
           coalesce(sum(enrollment) FILTER (dd_diff_max IS NOT NULL), 0)::BIGINT AS matched_members,
           coalesce(sum(enrollment) FILTER (dd_diff_max IS NULL), 0)::BIGINT AS excluded_members
    FROM (VALUES ('overall'), ('non_pdp'), ('from_zero')) cohorts(cohort) LEFT JOIN tagged USING (cohort)
    GROUP BY cohort
)
SELECT cohort, high / nullif(matched_members, 0) AS avg_change_max, low / nullif(matched_members, 0) AS avg_change_min,
       matched_members, excluded_members
FROM totals
