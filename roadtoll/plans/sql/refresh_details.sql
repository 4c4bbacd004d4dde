WITH p AS (
    SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault),
           max(severity) OVER accident AS max_severity, (count(*) OVER accident)::INTEGER AS ct
    FROM person_fields WHERE fault IS NULL AND received_at < TIMESTAMP '2021-07-01'
    WINDOW accident AS (PARTITION BY num_acc)
), c AS (
    SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM characteristic_fields WHERE fault IS NULL AND received_at < TIMESTAMP '2021-07-01'
), l AS (
    SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM place_fields WHERE fault IS NULL AND received_at < TIMESTAMP '2021-07-01'
), v AS (
    SELECT * EXCLUDE (delivery_id, office, received_at, raw_line, n_fields, fault)
    FROM vehicle_fields WHERE fault IS NULL AND received_at < TIMESTAMP '2021-07-01'
), both_tables AS (
    SELECT * EXCLUDE (severity, inj_raw), true AS is_old
    FROM p JOIN c USING (num_acc) JOIN l USING (num_acc) JOIN v USING (vehicle_id)
    UNION ALL BY NAME
    SELECT *, false AS is_old FROM build_details
), copies AS (
    SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS was, count(*) FILTER (NOT is_old) AS now
    FROM both_tables
    GROUP BY ALL
)
SELECT year, month, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after,
       sum(greatest(now - was, 0))::BIGINT AS rows_added,
       sum(greatest(was - now, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY year, month
