-- Every vehicle line with its values, null where unreadable. Lists count from 1 here.
WITH split AS (
    SELECT *, string_split(replace(raw_line, '"', ''), ',') AS f FROM vehicle_lines
), cleaned AS (
    SELECT delivery_id, office, received_at, raw_line, len(f) AS n_fields,
           f[1] AS num_acc_d,
           replace(f[2], '-1', '0') AS vehicle_id,
           replace(f[5], '-1', '0') AS vehicle_type,
           replace(f[6], '-1', '0') AS fixed_obstacle,
           replace(f[7], '-1', '0') AS movable_obstacle,
           replace(f[8], '-1', '0') AS shock,
           replace(f[9], '-1', '0') AS maneuver,
           replace(f[10], '-1', '0') AS motor
    FROM split
), typed AS (
    SELECT delivery_id, office, received_at, raw_line, n_fields,
           CASE WHEN num_acc_d SIMILAR TO '[+-]?[0-9]+' THEN try_cast(num_acc_d AS BIGINT) END
               AS num_acc_d,
           vehicle_id,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (delivery_id, office, received_at, raw_line, n_fields,
                                  num_acc_d, vehicle_id)),
               '^[+-]?[0-9]+$') AS INTEGER) AS '\0'
    FROM cleaned
)
SELECT *,
       CASE
           WHEN num_acc_d IS NULL THEN 0
           WHEN vehicle_type IS NULL THEN 4
           WHEN fixed_obstacle IS NULL THEN 5
           WHEN movable_obstacle IS NULL THEN 6
           WHEN shock IS NULL THEN 7
           WHEN maneuver IS NULL THEN 8
           WHEN motor IS NULL THEN 9
       END AS fault
FROM typed
