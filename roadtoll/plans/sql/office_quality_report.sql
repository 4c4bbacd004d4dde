SELECT source_table, office, count(*) AS n_lines, count(fault) AS n_bad,
       100 * n_bad / n_lines AS bad_pct,
       n_lines - n_bad - count(DISTINCT raw_line) FILTER (fault IS NULL) AS n_repeated
FROM all_lines
GROUP BY source_table, office
