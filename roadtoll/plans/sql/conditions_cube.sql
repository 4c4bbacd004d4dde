SELECT light, atmospheric_condition, surface_condition, count(*) AS person_rows,
       count(*) FILTER (injury = 4) AS killed, count(DISTINCT num_acc) AS accidents
FROM build_details
GROUP BY CUBE (light, atmospheric_condition, surface_condition)
HAVING count(*) > 0
