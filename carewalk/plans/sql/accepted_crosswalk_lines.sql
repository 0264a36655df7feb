WITH files AS (
    SELECT file_name,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(body), '..')], '') AS text
    FROM crosswalk_files
), lines AS (
    SELECT file_name, line, number
    FROM files, unnest([l FOR l IN regexp_split_to_array(text, '\r?\n') IF l <> '']) WITH ORDINALITY t(line, number)
), records AS (
    SELECT file_name, number,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)] AS fields
    FROM lines
), accepted AS (
    SELECT file_name, h.fields AS names, [CASE WHEN f NOT IN ('', 'NA', 'N/A') THEN f END FOR f IN r.fields] AS cells
    FROM records r JOIN records h USING (file_name)
    WHERE h.number = 1 AND r.number > 1 AND len(r.fields) <= len(h.fields)
      AND list_has_all(h.fields, ['PREVIOUS_CONTRACT_ID', 'PREVIOUS_PLAN_ID', 'CURRENT_CONTRACT_ID',
                                  'CURRENT_PLAN_ID', 'STATUS', 'PLAN_NAME'])
)
SELECT file_name,
       cells[list_position(names, 'PREVIOUS_CONTRACT_ID')] AS cid_curr,
       cells[list_position(names, 'PREVIOUS_PLAN_ID')] AS pid_curr,
       cells[list_position(names, 'CURRENT_CONTRACT_ID')] AS cid_next,
       cells[list_position(names, 'CURRENT_PLAN_ID')] AS pid_next,
       cells[list_position(names, 'STATUS')] AS cw_status,
       cells[list_position(names, 'PLAN_NAME')] AS plan_name
FROM accepted
