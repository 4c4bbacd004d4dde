WITH sets AS (
    SELECT concat_ws(',',
               'agglomeration=' || agglomeration, 'atmospheric_condition=' || atmospheric_condition,
               'collision_type=' || collision_type, 'gender=' || gender, 'light=' || light,
               'road_category=' || road_category, 'safety_equipment_1=' || safety_equipment_1,
               'surface_condition=' || surface_condition, 'vehicle_type=' || vehicle_type,
               'victim=' || victim) AS factor_set,
           count(*) FILTER (injury = 4) AS killed, count(*) AS n
    FROM model_rows
    GROUP BY CUBE (agglomeration, atmospheric_condition, collision_type, gender, light,
                   road_category, safety_equipment_1, surface_condition, vehicle_type, victim)
)
SELECT factor_set, len(string_split(factor_set, ','))::INTEGER AS set_size, killed, n,
       killed / n / (SELECT avg((injury = 4)::INTEGER) FROM model_rows) AS lift
FROM sets
WHERE factor_set <> '' AND killed > 0
  AND killed * 20 >= (SELECT count(*) FROM model_rows WHERE injury = 4)
