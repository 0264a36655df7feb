-- uses: deductible_change_detail
SELECT grouping(state) = 0 AS by_state, grouping(parent_organization) = 0 AS by_parent,
       grouping(plan_type) = 0 AS by_type, state, parent_organization, plan_type,
       sum(enrollment)::BIGINT AS members,
       sum(wt_dd_diff_max) / nullif(sum(enrollment), 0) AS avg_change_max,
       sum(wt_dd_diff_min) / nullif(sum(enrollment), 0) AS avg_change_min
FROM deductible_change_detail
GROUP BY CUBE (state, parent_organization, plan_type)
