SELECT field_name, code_value, count(*) AS n
FROM field_values ANTI JOIN code_labels USING (field_name, code_value)
WHERE field_name IN (SELECT field_name FROM code_labels)
GROUP BY ALL
