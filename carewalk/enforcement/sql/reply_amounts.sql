-- uses: reply_json_triage, reply_values
WITH items AS (
    SELECT reply_id, field, unnest(CASE WHEN type = 'ARRAY' THEN value ->> '$[*]' ELSE [value ->> '$'] END) AS item
    FROM reply_values
), amounts AS (
    SELECT reply_id, field,
           try_cast(regexp_extract(translate(item, '$,', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
                    AS DOUBLE) AS amount
    FROM items
)
SELECT reply_id,
       max(amount) FILTER (field = 'settlement_amount') AS settlement_amount,
       max(amount) FILTER (field = 'restitution_amount') AS restitution_amount,
       max(amount) FILTER (field = 'victims_affected') AS victims_affected
FROM reply_json_triage LEFT JOIN amounts USING (reply_id)
WHERE error IS NULL
GROUP BY reply_id
