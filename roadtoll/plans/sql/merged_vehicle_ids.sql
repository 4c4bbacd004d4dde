WITH mentions AS (
    SELECT vehicle_id, raw_line, num_acc_d AS num_acc, 'vehicle' AS feed
    FROM vehicle_fields WHERE fault IS NULL
    UNION ALL
    SELECT vehicle_id, raw_line, num_acc, 'person' FROM person_fields WHERE fault IS NULL
)
SELECT vehicle_id, replace(split_part(raw_line, ',', 2), '"', '') AS sent_id,
       count(*) FILTER (feed = 'vehicle') AS vehicle_rows,
       count(*) FILTER (feed = 'person') AS person_rows, count(DISTINCT num_acc) AS accidents
FROM mentions
GROUP BY vehicle_id, sent_id
QUALIFY count(*) OVER (PARTITION BY vehicle_id) > 1
