-- uses: latest_study_members AS members, deductible_changes
SELECT plan_type, offers_part_d, parent_organization, organization_marketing_name, state, county,
       cid_curr, pid_curr, enrollment, dd_curr, dd_next_max, dd_next_min, dd_diff_max, dd_diff_min,
       wt_dd_diff_max, wt_dd_diff_min, cw_status
FROM deductible_changes
