SELECT num_acc, source_ct, details_ct, coalesce(n, 0) AS details_rows,
       CASE WHEN details_ct IS NULL THEN 'missing_in_details'
            WHEN details_ct = source_ct THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT num_acc, count(*) AS source_ct FROM ingest_persons GROUP BY ALL)
FULL JOIN (SELECT num_acc, ct AS details_ct, count(*) AS n FROM build_details GROUP BY ALL)
USING (num_acc)
