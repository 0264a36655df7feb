-- The crosswalk of 2024 once the reissue is merged, in the columns of the input table.
-- uses: crosswalk_revision_merge
SELECT cid_curr AS previous_contract_id, pid_curr AS previous_plan_id,
       cid_next AS current_contract_id, pid_next AS current_plan_id, new_status AS status, 2024 AS from_year
FROM crosswalk_revision_merge
WHERE action <> 'deleted'
