-- uses: deductible_change_detail
SELECT parent_organization,
       CASE WHEN dd_next_max IS NULL THEN 'unknown' WHEN dd_next_min > 0 THEN 'loses'
            WHEN dd_next_max > 0 THEN 'may_lose' ELSE 'keeps' END AS outcome,
       coalesce(sum(enrollment), 0)::BIGINT AS members,
       coalesce(sum(wt_dd_diff_max), 0) AS added_dollars_max,
       coalesce(sum(wt_dd_diff_min), 0) AS added_dollars_min
FROM deductible_change_detail
WHERE dd_curr = 0
GROUP BY ALL
