SELECT light, max_severity, count(*) AS ct,
       row_number() OVER (ORDER BY max_severity, count(*) DESC, light)::INTEGER
           AS rn
FROM build_details
GROUP BY light, max_severity
