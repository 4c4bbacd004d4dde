-- Every characteristics line with its values, null where unreadable. Lists count from 1 here.
WITH split AS (
    SELECT *, string_split(replace(raw_line, '"', ''), ',') AS f FROM characteristic_lines
), cleaned AS (
    SELECT delivery_id, office, received_at, raw_line, len(f) AS n_fields,
           f[1] AS num_acc,
           replace(f[2], '-1', '0') AS day,
           replace(f[3], '-1', '0') AS month,
           replace(f[4], '-1', '0') AS year,
           replace(f[6], '-1', '0') AS light,
           replace(f[9], '-1', '0') AS agglomeration,
           replace(f[10], '-1', '0') AS intersection,
           replace(f[11], '-1', '0') AS atmospheric_condition,
           replace(f[12], '-1', '0') AS collision_type,
           replace(replace(left(f[5], 2), '.', ''), '-1', '0') AS hr
    FROM split
), typed AS (
    SELECT delivery_id, office, received_at, raw_line, n_fields,
           CASE WHEN num_acc SIMILAR TO '[+-]?[0-9]+' THEN try_cast(num_acc AS BIGINT) END
               AS num_acc,
           try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (delivery_id, office, received_at, raw_line, n_fields,
                                  num_acc)),
               '^[+-]?[0-9]+$') AS INTEGER) AS '\0'
    FROM cleaned
)
SELECT *,
       CASE
           WHEN num_acc IS NULL THEN 0
           WHEN day IS NULL THEN 1
           WHEN month IS NULL THEN 2
           WHEN year IS NULL THEN 3
           WHEN hr IS NULL THEN 4
           WHEN light IS NULL THEN 5
           WHEN agglomeration IS NULL THEN 8
           WHEN intersection IS NULL THEN 9
           WHEN atmospheric_condition IS NULL THEN 10
           WHEN collision_type IS NULL THEN 11
       END AS fault
FROM typed
