SELECT inj_raw, injury, severity, count(*) AS n
FROM ingest_persons
GROUP BY ALL
