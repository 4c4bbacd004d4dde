-- One row for each row of the wide table and each of its 33 coded columns.
UNPIVOT build_details
ON COLUMNS(* EXCLUDE (vehicle_id, num_acc, num_acc_d, day, year, ct, injury,
                      no_of_upstream, distance_from_upstream))
INTO NAME factor VALUE code
