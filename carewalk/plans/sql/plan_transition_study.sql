-- uses: reissued_crosswalk AS plan_crosswalk, discontinuation_impact, deductible_change_headlines
SELECT 'discontinuation' AS section, plan_type, cw_status, count AS members,
       NULL::DOUBLE AS avg_change_max, NULL::DOUBLE AS avg_change_min
FROM discontinuation_impact
UNION ALL
SELECT cohort, NULL, NULL, members, avg_change_max, avg_change_min FROM deductible_change_headlines
