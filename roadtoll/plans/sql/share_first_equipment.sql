SELECT injury, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ingest_persons
WHERE safety_equipment_1 > 0
GROUP BY injury
