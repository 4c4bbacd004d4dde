-- Every place line with its values, null where unreadable. Lists count from 1 here.
WITH split AS (
    SELECT *, string_split(replace(raw_line, '"', ''), ',') AS f FROM place_lines
), cleaned AS (
    SELECT delivery_id, office, received_at, raw_line, len(f) AS n_fields,
           f[1] AS num_acc,
           replace(f[2], '-1', '0') AS road_category,
           replace(f[6], '-1', '0') AS traffic_regime,
           replace(translate(f[7], '()', ''), '-1', '0') AS no_of_lane,
           replace(translate(f[8], '()', ''), '-1', '0') AS cycle_lane,
           replace(translate(f[9], '()', ''), '-1', '0') AS longitudinal_profile,
           replace(translate(f[10], '()', ''), '-1', '0') AS no_of_upstream,
           replace(translate(f[11], '()', ''), '-1', '0') AS distance_from_upstream,
           replace(translate(f[12], '()', ''), '-1', '0') AS plan_layout,
           replace(translate(f[15], '()', ''), '-1', '0') AS surface_condition,
           replace(translate(f[16], '()', ''), '-1', '0') AS infrastructure,
           replace(translate(f[17], '()', ''), '-1', '0') AS situation_accident,
           replace(translate(f[18], '()', ''), '-1', '0') AS near_school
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
           WHEN road_category IS NULL THEN 1
           WHEN traffic_regime IS NULL THEN 5
           WHEN no_of_lane IS NULL THEN 6
           WHEN cycle_lane IS NULL THEN 7
           WHEN longitudinal_profile IS NULL THEN 8
           WHEN no_of_upstream IS NULL THEN 9
           WHEN distance_from_upstream IS NULL THEN 10
           WHEN plan_layout IS NULL THEN 11
           WHEN surface_condition IS NULL THEN 14
           WHEN infrastructure IS NULL THEN 15
           WHEN situation_accident IS NULL THEN 16
           WHEN near_school IS NULL THEN 17
       END AS fault
FROM typed
