SELECT vehicle_id, count(*) AS vehicle_rows, count(DISTINCT num_acc_d) AS accidents,
       (SELECT count(*) FROM ingest_persons p WHERE p.vehicle_id = o.vehicle_id) AS person_rows,
       (SELECT count(*) FROM ingest_persons p JOIN ingest_vehicles v USING (vehicle_id)
        WHERE p.vehicle_id = o.vehicle_id AND p.num_acc <> v.num_acc_d) AS foreign_pairs
FROM ingest_vehicles o
GROUP BY vehicle_id
HAVING count(*) >= 2
