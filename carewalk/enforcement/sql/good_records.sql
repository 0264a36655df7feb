-- uses: extract_records
SELECT *,
       list_distinct([nullif(lower(trim(name, ' ')), '') FOR name IN string_split(coalesce(subject_name, ''), ';')])
           AS subjects,
       coalesce(settlement_amount, 0) + coalesce(restitution_amount, 0) AS amount
FROM extract_records
WHERE error IS NULL
