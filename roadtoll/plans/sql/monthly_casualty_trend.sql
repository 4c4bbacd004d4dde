WITH months AS (
    SELECT year, month, count(DISTINCT num_acc) AS accidents, count(*) AS person_rows,
           count(*) FILTER (injury = 4) AS killed
    FROM build_details
    WHERE year BETWEEN 1900 AND 2099 AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *,
       (SELECT e.killed FROM months e WHERE e.year = m.year - 1 AND e.month = m.month)
           AS killed_year_before,
       (SELECT sum(e.killed) FROM months e
        WHERE (m.year - e.year) * 12 + m.month - e.month BETWEEN 0 AND 11)::BIGINT
           AS killed_12_months
FROM months m
