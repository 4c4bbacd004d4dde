SELECT factor, code, code_text,
       count(*) FILTER (injury = 1) AS unharmed, count(*) FILTER (injury = 2) AS slight,
       count(*) FILTER (injury = 3) AS hospitalized, count(*) FILTER (injury = 4) AS killed,
       100 * killed / count(*) AS killed_pct
FROM detail_codes LEFT JOIN code_labels ON field_name = factor AND code_value = code
WHERE injury BETWEEN 1 AND 4
GROUP BY factor, code, code_text
