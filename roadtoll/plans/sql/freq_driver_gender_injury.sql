SELECT gender, injury, count(*) AS ct,
       row_number() OVER (ORDER BY injury, count(*) DESC, gender)::INTEGER AS rn
FROM build_details
WHERE victim = 1
GROUP BY gender, injury
