-- One row for each good line and each of its int fields.
SELECT 'person_lines' AS source_table, field_name, code_value
FROM (UNPIVOT ingest_persons ON COLUMNS(* EXCLUDE (num_acc, vehicle_id))
      INTO NAME field_name VALUE code_value)
UNION ALL
SELECT 'characteristic_lines', field_name, code_value
FROM (UNPIVOT ingest_characteristics ON COLUMNS(* EXCLUDE (num_acc))
      INTO NAME field_name VALUE code_value)
UNION ALL
SELECT 'place_lines', field_name, code_value
FROM (UNPIVOT ingest_places ON COLUMNS(* EXCLUDE (num_acc))
      INTO NAME field_name VALUE code_value)
UNION ALL
SELECT 'vehicle_lines', field_name, code_value
FROM (UNPIVOT ingest_vehicles ON COLUMNS(* EXCLUDE (num_acc_d, vehicle_id))
      INTO NAME field_name VALUE code_value)
