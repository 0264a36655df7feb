-- uses: deductible_change_detail
WITH changes AS (
    SELECT state, enrollment, unnest(['max', 'min']) AS bound, unnest([dd_diff_max, dd_diff_min]) AS change
    FROM deductible_change_detail
    WHERE enrollment > 0 AND dd_diff_max IS NOT NULL
), cumulative AS (
    SELECT *, 100 * sum(enrollment) OVER (PARTITION BY state, bound ORDER BY change) AS reached,
           sum(enrollment) OVER (PARTITION BY state, bound) AS total
    FROM changes
)
SELECT state, bound, total::BIGINT AS members,
       min(change) FILTER (reached >= 10 * total) AS p10,
       min(change) FILTER (reached >= 25 * total) AS p25,
       min(change) FILTER (reached >= 50 * total) AS p50,
       min(change) FILTER (reached >= 75 * total) AS p75,
       min(change) FILTER (reached >= 90 * total) AS p90
FROM cumulative
GROUP BY state, bound, total
