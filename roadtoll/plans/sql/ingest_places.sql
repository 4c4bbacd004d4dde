SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
FROM place_fields
WHERE fault IS NULL
