SELECT * EXCLUDE (vehicle_id, num_acc, num_acc_d)
FROM usable_rows
