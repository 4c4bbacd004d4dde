SELECT p.num_acc, vehicle_id, victim, injury, year, month, day, hr, light, atmospheric_condition
FROM person_fields p JOIN characteristic_fields c ON c.num_acc = p.num_acc
WHERE p.fault IS NULL AND c.fault IS NULL
  AND p.received_at BETWEEN c.received_at - INTERVAL 720 HOURS
                        AND c.received_at + INTERVAL 720 HOURS
