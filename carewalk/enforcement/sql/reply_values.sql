-- The last value of every top-level key of a usable reply.
-- uses: reply_json_triage
SELECT reply_id, e.key AS field, e.value::JSON AS value, e.type AS type
FROM (FROM reply_json_triage WHERE error IS NULL), json_each(json_text) e
QUALIFY row_number() OVER (PARTITION BY reply_id, e.key ORDER BY e.id DESC) = 1
