SELECT npi, pri_spec, count(*) OVER peers AS n_peers, payment_per_patient,
       (sum(tot_mdcr_pymt_amt) FILTER (payment_per_patient IS NOT NULL) OVER peers)::DOUBLE
           / sum(tot_benes) FILTER (payment_per_patient IS NOT NULL) OVER peers AS peer_payment_per_patient,
       CASE WHEN avg_final_score IS NOT NULL
            THEN count(avg_final_score) OVER (peers ORDER BY avg_final_score) / count(avg_final_score) OVER peers
       END AS score_percentile
FROM (SELECT *, CASE WHEN tot_benes > 0 THEN tot_mdcr_pymt_amt::DOUBLE / tot_benes END AS payment_per_patient
      FROM providers)
WINDOW peers AS (PARTITION BY pri_spec)
