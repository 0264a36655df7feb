-- uses: reply_json_triage
SELECT DISTINCT r.*, json_text, error FROM model_replies r JOIN reply_json_triage USING (reply_id)
