-- The result of the default statement.
SELECT injury, count(*) AS sent_persons, count(*) AS persons,
       count(*) FILTER (safety_equipment_1 > 0) AS equipped_persons,
       (SELECT count(*) FROM build_details d WHERE d.injury = p.injury) AS details_rows,
       (SELECT count(DISTINCT num_acc) FROM build_details d WHERE d.injury = p.injury) AS accidents
FROM ingest_persons p
GROUP BY injury
