SELECT year(snapshot_date)::INT AS plan_year, state, county, contract_id, plan_id, part_d_drug_deductible AS dd
FROM plan_landscape
