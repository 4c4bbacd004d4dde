SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
FROM vehicle_fields
WHERE fault IS NULL
