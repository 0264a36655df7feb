-- uses: tidied_snapshot AS plan_enrollment, respelled_members AS members, deductible_change_matched
FROM deductible_change_matched
