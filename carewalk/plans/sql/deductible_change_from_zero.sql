-- uses: deductible_change_detail
SELECT sum(wt_dd_diff_max) / nullif(sum(enrollment), 0) AS avg_change_max,
       sum(wt_dd_diff_min) / nullif(sum(enrollment), 0) AS avg_change_min,
       sum(enrollment)::BIGINT AS members
FROM deductible_change_detail
WHERE dd_curr = 0
