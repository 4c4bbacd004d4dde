-- The model rows with all columns of the wide table.
SELECT *
FROM build_details
WHERE injury BETWEEN 1 AND 4
  AND COLUMNS(* EXCLUDE (vehicle_id, num_acc, num_acc_d, day, year, ct, injury,
                         no_of_upstream, distance_from_upstream)) >= 0
