SELECT num_acc, raw_max, details_max,
       CASE WHEN details_max IS NULL THEN 'missing_in_details'
            WHEN details_max = raw_max THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT num_acc, max(inj_raw) AS raw_max FROM ingest_persons GROUP BY ALL)
FULL JOIN (SELECT DISTINCT num_acc, max_severity AS details_max FROM build_details)
USING (num_acc)
