WITH observed AS (
    SELECT factor, code, injury, count(*) AS n
    FROM (UNPIVOT model_rows
          ON COLUMNS(* EXCLUDE (day, year, ct, injury, no_of_upstream, distance_from_upstream))
          INTO NAME factor VALUE code)
    GROUP BY ALL
), cells AS (
    SELECT factor, code, injury, coalesce(n, 0) AS n,
           n_code * n_class / (SELECT count(*) FROM model_rows) AS expected
    FROM (SELECT factor, code, sum(n) AS n_code FROM observed GROUP BY ALL)
    JOIN (SELECT factor, injury, sum(n) AS n_class FROM observed GROUP BY ALL) USING (factor)
    LEFT JOIN observed USING (factor, code, injury)
), tested AS (
    SELECT factor, count(DISTINCT code) AS n_codes, count(DISTINCT injury) AS n_classes,
           sum(n) AS n_all, sum((n - expected) ^ 2 / expected) AS statistic,
           least(n_codes, n_classes) - 1 AS m
    FROM cells
    GROUP BY factor
)
SELECT factor, n_codes, if(m = 0, 0, statistic) AS chi_square,
       (n_codes - 1) * (n_classes - 1) AS dof,
       CASE WHEN m > 0 THEN sqrt(statistic / (n_all * m)) END AS cramers_v
FROM tested
