-- uses: deductible_change_detail
WITH weighted AS (SELECT *, nullif(sum(enrollment) OVER (), 0) AS everyone FROM deductible_change_detail)
SELECT cw_status, sum(enrollment)::BIGINT AS members, sum(enrollment) / everyone AS member_share,
       CASE WHEN sum(enrollment) <> 0 THEN sum(wt_dd_diff_max) / everyone END AS contribution_max,
       CASE WHEN sum(enrollment) <> 0 THEN sum(wt_dd_diff_min) / everyone END AS contribution_min
FROM weighted
GROUP BY cw_status, everyone
