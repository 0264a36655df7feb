-- The date that each date text of a reply or an article stands for.
-- uses: reply_values
SELECT text,
       CASE WHEN regexp_full_match(trim(text, ' '),
                                   '\d{4}(-\d\d?){0,2}|\d\d?/\d\d?/\d{4}|[A-Za-z]+ (\d\d?, )?\d{4}')
            THEN try_strptime(trim(text, ' '), ['%Y-%m-%d', '%Y-%m', '%Y', '%m/%d/%Y', '%B %d, %Y', '%b %d, %Y',
                                                '%B %Y', '%b %Y'])::DATE END AS reading
FROM (SELECT value ->> '$' AS text FROM reply_values WHERE field LIKE '%date'
      UNION SELECT resolution_date FROM enforcement_articles)
