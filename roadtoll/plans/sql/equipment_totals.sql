SELECT count(*) AS n_persons,
       count(*) FILTER (e1 > 0 OR e2 > 0 OR e3 > 0) AS any_equipment,
       count(*) FILTER (e1 = 0 AND e2 = 0 AND e3 = 0) AS no_equipment,
       count(*) FILTER (greatest(e1, e2, e3) <= 0 AND least(e1, e2, e3) < 0) AS neither,
       count(*) FILTER (e1 > 0) AS first_equipment,
       count(*) FILTER (e1 = 0) AS no_first_equipment
FROM (SELECT safety_equipment_1 AS e1, safety_equipment_2 AS e2, safety_equipment_3 AS e3
      FROM ingest_persons)
