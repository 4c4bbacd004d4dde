SELECT injury, n_balanced,
       (row_number() OVER (ORDER BY n_balanced DESC, injury) - 1)::DOUBLE AS label
FROM (SELECT injury, count(*) AS n_balanced FROM oversample_exact GROUP BY injury)
