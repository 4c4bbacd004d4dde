SELECT source_table, delivery_id, raw_line,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN too_short THEN 'too_short'
            ELSE 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN fault END AS bad_position
FROM all_lines
WHERE fault IS NOT NULL
