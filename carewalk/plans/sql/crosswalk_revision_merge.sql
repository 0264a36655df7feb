-- uses: crosswalk_dedup, accepted_crosswalk_lines
WITH stored AS (
    SELECT [cid_curr, pid_curr, cid_next, pid_next] AS ids, cw_status FROM crosswalk_dedup WHERE from_year = 2024
), reissued AS (
    SELECT [cid_curr, pid_curr, cid_next, pid_next] AS ids, min(cw_status) AS cw_status
    FROM accepted_crosswalk_lines GROUP BY ALL
), compared AS (
    SELECT coalesce(s.ids, r.ids) AS ids, s.cw_status AS old_status, r.cw_status AS reissued_status,
           CASE WHEN s.ids IS NULL THEN 'inserted'
                WHEN r.ids IS NOT NULL AND s.cw_status IS NOT DISTINCT FROM r.cw_status THEN 'unchanged'
                WHEN r.ids IS NOT NULL THEN 'updated'
                WHEN EXISTS (FROM reissued n WHERE n.ids[1] = s.ids[1] AND n.ids[2] = s.ids[2]) THEN 'deleted'
                ELSE 'kept' END AS action
    FROM stored s FULL JOIN reissued r ON s.ids IS NOT DISTINCT FROM r.ids
)
SELECT ids[1] AS cid_curr, ids[2] AS pid_curr, ids[3] AS cid_next, ids[4] AS pid_next, action, old_status,
       CASE WHEN action = 'kept' THEN old_status ELSE reissued_status END AS new_status
FROM compared
