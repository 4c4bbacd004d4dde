SELECT source_table, received_at::DATE AS received_date,
       count(*) FILTER (fault IS NULL) AS n_loaded, count(fault) AS n_rejected
FROM all_lines
GROUP BY ALL
