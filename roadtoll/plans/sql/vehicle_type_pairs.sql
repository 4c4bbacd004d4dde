WITH types AS (
    SELECT num_acc_d, vehicle_type, count(DISTINCT vehicle_id) AS vehicles,
           num_acc_d IN (SELECT num_acc FROM ingest_persons WHERE injury = 4) AS fatal
    FROM ingest_vehicles
    GROUP BY num_acc_d, vehicle_type
)
SELECT a.vehicle_type AS type_a, b.vehicle_type AS type_b,
       count(*) AS accidents, count(*) FILTER (a.fatal) AS fatal_accidents
FROM types a JOIN types b USING (num_acc_d)
WHERE type_a < type_b OR (type_a = type_b AND a.vehicles >= 2)
GROUP BY ALL
