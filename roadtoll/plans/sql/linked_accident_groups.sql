WITH RECURSIVE uses AS (
    SELECT DISTINCT vehicle_id, num_acc_d FROM ingest_vehicles
), links AS (
    SELECT DISTINCT a.num_acc_d AS one, b.num_acc_d AS other
    FROM uses a JOIN uses b USING (vehicle_id)
), reached (start, num_acc) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT start, other FROM reached JOIN links ON one = num_acc WHERE other > start
)
SELECT num_acc, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT num_acc, min(start) AS group_id FROM reached GROUP BY num_acc)
