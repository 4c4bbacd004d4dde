SELECT p.vehicle_id, c.*, r.max_severity, r.ct, l.* EXCLUDE (num_acc),
       p.* EXCLUDE (num_acc, vehicle_id, severity, inj_raw), v.* EXCLUDE (vehicle_id)
FROM ingest_persons p
JOIN ingest_characteristics c ON c.num_acc = p.num_acc
JOIN rollup_accident r ON r.num_acc = p.num_acc
JOIN ingest_places l ON l.num_acc = p.num_acc
JOIN ingest_vehicles v ON v.vehicle_id = p.vehicle_id
