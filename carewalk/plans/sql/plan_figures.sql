-- What a refresh of the published detail compares for each plan.
-- uses: deductible_change_detail
SELECT cid_curr, pid_curr, count(*) AS n_rows,
       coalesce(sum(enrollment) FILTER (cw_status = 'Terminated/Non-renewed Contract'), 0) AS terminated,
       coalesce(sum(wt_dd_diff_max), 0) AS dollars_max, coalesce(sum(wt_dd_diff_min), 0) AS dollars_min
FROM deductible_change_detail
GROUP BY ALL
