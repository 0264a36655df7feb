-- uses: reply_json_triage, reply_values, date_readings
SELECT reply_id,
       max(reading) FILTER (field = 'violation_start_date') AS violation_start_date,
       max(reading) FILTER (field = 'violation_end_date') AS violation_end_date,
       max(reading) FILTER (field = 'resolution_date') AS resolution_date
FROM reply_json_triage LEFT JOIN reply_values USING (reply_id) LEFT JOIN date_readings ON text = (value ->> '$')
WHERE error IS NULL
GROUP BY reply_id
