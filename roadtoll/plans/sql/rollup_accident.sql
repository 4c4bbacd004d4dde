SELECT num_acc, count(*)::INTEGER AS ct, max(severity) AS max_severity
FROM ingest_persons
GROUP BY num_acc
