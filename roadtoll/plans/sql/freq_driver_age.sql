SELECT age, count(*) AS ct, row_number() OVER (ORDER BY count(*) DESC, age)::INTEGER AS rn
FROM (SELECT year::BIGINT - year_born AS age FROM build_details WHERE victim = 1)
GROUP BY age
