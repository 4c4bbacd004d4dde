WITH numbered AS (
    SELECT row_number() OVER () AS row_id, * FROM usable_rows
), entries AS (
    SELECT row_id, num_acc, vehicle_id, injury, dimension,
           (first_slot + if(feature = 'ct', 0, code))::BIGINT AS slot,
           if(feature = 'ct', code, 1)::DOUBLE AS slot_value
    FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (row_id, num_acc, vehicle_id, injury, num_acc_d))
          INTO NAME feature VALUE code)
    JOIN onehot_layout USING (feature)
    WHERE first_slot IS NOT NULL AND (feature = 'ct' OR code < slots)
)
SELECT num_acc, vehicle_id, label, dimension,
       list(slot ORDER BY slot) AS slot_indices, list(slot_value ORDER BY slot) AS slot_values
FROM entries JOIN label_index USING (injury)
GROUP BY row_id, num_acc, vehicle_id, label, dimension
