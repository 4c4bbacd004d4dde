SELECT severity, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ingest_persons
WHERE safety_equipment_1 > 0 OR safety_equipment_2 > 0 OR safety_equipment_3 > 0
GROUP BY severity
