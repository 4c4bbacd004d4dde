SELECT source_table, field_name, count(*) AS n,
       count(*) FILTER (code_value = 0) AS n_zero, count(*) FILTER (code_value < 0) AS n_negative,
       count(DISTINCT code_value) AS n_distinct,
       min(code_value) AS min_value, max(code_value) AS max_value
FROM field_values
GROUP BY ALL
