-- The lines of all four feeds; fault is null for a good line.
SELECT 'person_lines' AS source_table, delivery_id, office, received_at, raw_line, fault,
       n_fields < 15 AS too_short
FROM person_fields
UNION ALL
SELECT 'characteristic_lines' AS source_table, delivery_id, office, received_at, raw_line, fault,
       n_fields < 12 AS too_short
FROM characteristic_fields
UNION ALL
SELECT 'place_lines' AS source_table, delivery_id, office, received_at, raw_line, fault,
       n_fields < 18 AS too_short
FROM place_fields
UNION ALL
SELECT 'vehicle_lines' AS source_table, delivery_id, office, received_at, raw_line, fault,
       n_fields < 10 AS too_short
FROM vehicle_fields
