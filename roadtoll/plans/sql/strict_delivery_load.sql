SELECT delivery_id, count(*) AS n_lines, count(fault) AS n_bad, n_bad = 0 AS accepted,
       if(accepted, count(*) FILTER (source_table = 'person_lines'), 0) AS persons_loaded,
       if(accepted, count(*) FILTER (source_table = 'characteristic_lines'), 0)
           AS characteristics_loaded,
       if(accepted, count(*) FILTER (source_table = 'place_lines'), 0) AS places_loaded,
       if(accepted, count(*) FILTER (source_table = 'vehicle_lines'), 0) AS vehicles_loaded
FROM all_lines
GROUP BY delivery_id
