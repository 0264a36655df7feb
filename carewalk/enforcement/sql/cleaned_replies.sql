-- uses: reply_text_fields, reply_amounts, reply_dates
FROM reply_text_fields JOIN reply_amounts USING (reply_id) JOIN reply_dates USING (reply_id)
