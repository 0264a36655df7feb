-- uses: good_records
SELECT coalesce(state_name, 'Unknown') AS state, year(resolution_date)::INT AS resolution_year, count(*) AS n_articles,
       coalesce(sum(settlement_amount), 0) AS settlement_total,
       coalesce(sum(restitution_amount), 0) AS restitution_total,
       coalesce(sum(victims_affected), 0) AS victims_total,
       median((resolution_date - violation_end_date)::DOUBLE) FILTER (resolution_date >= violation_end_date)
           AS median_days
FROM good_records
LEFT JOIN state_codes ON lower(trim(split_part(location_state, ';', 1), ' ')) IN (lower(state_code), lower(state_name))
GROUP BY 1, 2
