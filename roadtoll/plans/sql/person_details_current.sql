WITH c AS (
    SELECT DISTINCT ON (num_acc)
           * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM characteristic_fields WHERE fault IS NULL
    ORDER BY received_at DESC, delivery_id DESC, raw_line DESC
), l AS (
    SELECT DISTINCT ON (num_acc)
           * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM place_fields WHERE fault IS NULL
    ORDER BY received_at DESC, delivery_id DESC, raw_line DESC
), v AS (
    SELECT DISTINCT ON (num_acc_d, vehicle_id)
           * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM vehicle_fields WHERE fault IS NULL
    ORDER BY received_at DESC, delivery_id DESC, raw_line DESC
)
SELECT p.vehicle_id, p.num_acc, c.* EXCLUDE (num_acc), r.max_severity, r.ct, l.* EXCLUDE (num_acc),
       p.* EXCLUDE (num_acc, vehicle_id, severity, inj_raw), v.* EXCLUDE (num_acc_d, vehicle_id)
FROM ingest_persons p
JOIN rollup_accident r ON r.num_acc = p.num_acc
LEFT JOIN c ON c.num_acc = p.num_acc
LEFT JOIN l ON l.num_acc = p.num_acc
LEFT JOIN v ON v.num_acc_d = p.num_acc AND v.vehicle_id = p.vehicle_id
