-- uses: good_records
WITH terms AS (
    SELECT page_url, unnest(['prison', 'probation']) AS kind, lower(unnest([prison_term, probation_term])) AS term
    FROM good_records
), durations AS (
    SELECT page_url, kind, piece_number,
           unnest(regexp_extract_all(piece, '(\d+(\.\d+)?|-?\b[a-z]+)[ -](year|month)s?\b')) AS duration
    FROM terms, unnest(string_split(term, ';')) WITH ORDINALITY pieces(piece, piece_number)
), lengths AS (
    SELECT page_url, kind, piece_number,
           sum(coalesce(try_cast(regexp_extract(duration, '^[\d.]+') AS DOUBLE),
                        list_position(['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten',
                                       'eleven', 'twelve'], regexp_extract(duration, '^[a-z]+')))
               * if(regexp_matches(duration, 'years?$'), 12, 1)) AS months
    FROM durations GROUP BY ALL
)
SELECT page_url, prison_term, probation_term, max(months) FILTER (kind = 'prison') AS prison_months,
       max(months) FILTER (kind = 'probation') AS probation_months
FROM good_records LEFT JOIN lengths USING (page_url)
WHERE prison_term <> '' OR probation_term <> ''
GROUP BY ALL
