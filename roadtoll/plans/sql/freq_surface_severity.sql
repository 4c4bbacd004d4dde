SELECT surface_condition, max_severity, count(*) AS ct,
       row_number() OVER (ORDER BY max_severity, count(*) DESC, surface_condition)::INTEGER
           AS rn
FROM build_details
GROUP BY surface_condition, max_severity
