WITH owners AS (
    SELECT contract_id, snapshot_date, first(parent_organization ORDER BY loaded_at DESC, parent_organization) AS parent
    FROM plan_enrollment
    WHERE contract_id IS NOT NULL AND parent_organization IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT contract_id, parent, min(snapshot_date) AS valid_from, count(*) AS n_snapshots
    FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY snapshot_date)
                    - row_number() OVER (PARTITION BY contract_id, parent ORDER BY snapshot_date) AS island
          FROM owners)
    GROUP BY contract_id, parent, island
)
SELECT contract_id, valid_from, lead(valid_from) OVER (PARTITION BY contract_id ORDER BY valid_from) AS valid_to,
       parent AS parent_organization, n_snapshots
FROM periods
