-- uses: monthly_study_members AS members, deductible_changes
SELECT snapshot_date, plan_type, sum(enrollment)::BIGINT AS members,
       sum(wt_dd_diff_max) / nullif(sum(enrollment), 0) AS avg_change_max,
       sum(wt_dd_diff_min) / nullif(sum(enrollment), 0) AS avg_change_min
FROM deductible_changes
GROUP BY snapshot_date, plan_type
