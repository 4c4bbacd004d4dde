SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault), delivery_id
FROM characteristic_fields
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY num_acc ORDER BY received_at DESC, delivery_id DESC, raw_line DESC) = 1
