SELECT atmospheric_condition, max_severity, count(*) AS ct,
       row_number() OVER (ORDER BY max_severity, count(*) DESC, atmospheric_condition)::INTEGER
           AS rn
FROM build_details
GROUP BY atmospheric_condition, max_severity
