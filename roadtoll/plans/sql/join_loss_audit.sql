SELECT has_characteristics, has_place, has_vehicle,
       count(*) AS n_persons, count(*) FILTER (injury = 4) AS killed,
       if(has_characteristics AND has_place AND has_vehicle,
          (SELECT count(*) FROM build_details), 0) AS details_rows
FROM (
    SELECT injury,
           num_acc IN (SELECT num_acc FROM ingest_characteristics) AS has_characteristics,
           num_acc IN (SELECT num_acc FROM ingest_places) AS has_place,
           vehicle_id IN (SELECT vehicle_id FROM ingest_vehicles) AS has_vehicle
    FROM ingest_persons)
GROUP BY has_characteristics, has_place, has_vehicle
