-- uses: deductible_change_overall, deductible_change_non_pdp, deductible_change_from_zero
SELECT 'overall' AS cohort, * FROM deductible_change_overall
UNION ALL SELECT 'non_pdp', * FROM deductible_change_non_pdp
UNION ALL SELECT 'from_zero', * FROM deductible_change_from_zero
