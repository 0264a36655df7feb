-- uses: latest_study_members AS members, deductible_changes
SELECT plan_type,
       sum(dd_diff_max * weight) / nullif(sum(weight), 0) AS avg_change_max,
       sum(dd_diff_min * weight) / nullif(sum(weight), 0) AS avg_change_min,
       sum(weight) AS members
FROM (SELECT *, enrollment / count(*) OVER (PARTITION BY source_row) AS weight FROM deductible_changes)
GROUP BY plan_type
