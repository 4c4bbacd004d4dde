SELECT injury, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM build_details
WHERE injury BETWEEN 1 AND 4
GROUP BY injury
