-- Cut at its quotes, a line's pieces lie outside and inside them by turns. The quotes are then
-- gone, so that character is free to mark the commas that separate fields.
WITH split AS (
    SELECT fault,
           [num_acc, road_category, traffic_regime, no_of_lane, cycle_lane, longitudinal_profile,
            no_of_upstream, distance_from_upstream, plan_layout, surface_condition, infrastructure,
            situation_accident, near_school] AS plain,
           string_split(array_to_string(
               [if(i % 2 = 1, replace(piece, ',', '"'), piece)
                FOR piece, i IN string_split(raw_line, '"')], ''), '"') AS f
    FROM place_fields
), cleaned AS (
    SELECT *, [f[1]]
              || [replace(f[p + 1], '-1', '0') FOR p IN [1, 5]]
              || [replace(translate(f[p + 1], '()', ''), '-1', '0')
                  FOR p IN [6, 7, 8, 9, 10, 11, 14, 15, 16, 17]] AS texts
    FROM split
), typed AS (
    SELECT *, [CASE WHEN t NOT SIMILAR TO '[+-]?[0-9]+' THEN NULL
                    WHEN i = 1 THEN try_cast(t AS BIGINT)
                    ELSE try_cast(t AS INTEGER) END FOR t, i IN texts] AS v
    FROM cleaned
)
SELECT v[1] AS num_acc, f[3] AS road, v[2]::INTEGER AS road_category,
       v[3]::INTEGER AS traffic_regime, v[4]::INTEGER AS no_of_lane, v[5]::INTEGER AS cycle_lane,
       v[6]::INTEGER AS longitudinal_profile, v[7]::INTEGER AS no_of_upstream,
       v[8]::INTEGER AS distance_from_upstream, v[9]::INTEGER AS plan_layout,
       v[10]::INTEGER AS surface_condition, v[11]::INTEGER AS infrastructure,
       v[12]::INTEGER AS situation_accident, v[13]::INTEGER AS near_school,
       CASE WHEN fault IS NOT NULL THEN 'rejected'
            WHEN v = plain THEN 'same'
            ELSE 'different' END AS plain_reading
FROM typed
WHERE list_count(v) = 13
