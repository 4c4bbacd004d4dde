-- Every person line with its values, null where unreadable. Lists count from 1 here.
WITH split AS (
    SELECT *, string_split(replace(raw_line, '"', ''), ',') AS f FROM person_lines
), cleaned AS (
    SELECT delivery_id, office, received_at, raw_line, len(f) AS n_fields,
           f[1] AS num_acc,
           replace(f[2], '-1', '0') AS vehicle_id,
           replace(f[5], '-1', '0') AS victim,
           translate(replace(f[6], '-1', '0'), '42', '24') AS injury,
           replace(f[7], '-1', '0') AS gender,
           replace(f[8], '-1', '0') AS year_born,
           replace(f[10], '-1', '0') AS safety_equipment_1,
           replace(f[11], '-1', '0') AS safety_equipment_2,
           replace(f[12], '-1', '0') AS safety_equipment_3,
           replace(f[13], '-1', '0') AS pedestrian_location,
           replace(replace(replace(f[14], 'B', '0'), 'A', '10'), '-1', '0') AS pedestrian_action,
           replace(f[15], '-1', '0') AS alone_pedestrian,
           translate(f[6], '42', '24') AS severity,
           replace(f[6], '-1', '0') AS inj_raw
    FROM split
), typed AS (
    SELECT delivery_id, office, received_at, raw_line, n_fields,
           CASE WHEN num_acc SIMILAR TO '[+-]?[0-9]+' THEN try_cast(num_acc AS BIGINT) END
               AS num_acc,
           vehicle_id,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (delivery_id, office, received_at, raw_line, n_fields,
                                  num_acc, vehicle_id)),
               '^[+-]?[0-9]+$') AS INTEGER) AS '\0'
    FROM cleaned
)
SELECT *,
       CASE
           WHEN num_acc IS NULL THEN 0
           WHEN victim IS NULL THEN 4
           WHEN injury IS NULL OR severity IS NULL OR inj_raw IS NULL THEN 5
           WHEN gender IS NULL THEN 6
           WHEN year_born IS NULL THEN 7
           WHEN safety_equipment_1 IS NULL THEN 9
           WHEN safety_equipment_2 IS NULL THEN 10
           WHEN safety_equipment_3 IS NULL THEN 11
           WHEN pedestrian_location IS NULL THEN 12
           WHEN pedestrian_action IS NULL THEN 13
           WHEN alone_pedestrian IS NULL THEN 14
       END AS fault
FROM typed
