WITH sizes AS (
    SELECT feature,
           CASE WHEN feature <> 'ct' THEN max(code)::BIGINT + 1 END AS categories,
           coalesce(categories - 1, 1) AS slots,
           list_position([
               'month', 'light', 'agglomeration', 'intersection', 'atmospheric_condition',
               'collision_type', 'hr', 'road_category', 'traffic_regime', 'longitudinal_profile',
               'pedestrian_location', 'pedestrian_action', 'alone_pedestrian', 'plan_layout',
               'surface_condition', 'infrastructure', 'ct', 'max_severity', 'situation_accident',
               'gender', 'year_born', 'safety_equipment_1', 'safety_equipment_2', 'victim',
               'safety_equipment_3', 'vehicle_type', 'fixed_obstacle', 'movable_obstacle', 'shock',
               'maneuver', 'motor'], feature) AS place
    FROM (UNPIVOT model_rows
          ON COLUMNS(* EXCLUDE (day, year, injury, no_of_upstream, distance_from_upstream))
          INTO NAME feature VALUE code)
    GROUP BY feature
)
SELECT feature, categories, slots,
       CASE WHEN place IS NOT NULL THEN
           (SELECT coalesce(sum(e.slots), 0) FROM sizes e WHERE e.place < s.place)
       END::BIGINT AS first_slot,
       (SELECT sum(slots) FROM sizes WHERE place IS NOT NULL)::BIGINT AS dimension
FROM sizes s
