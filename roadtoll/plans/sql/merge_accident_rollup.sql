SELECT num_acc, count(*)::INTEGER AS ct, max(severity) AS max_severity,
       nullif(count(*) FILTER (is_old), 0)::INTEGER AS old_ct,
       max(severity) FILTER (is_old) AS old_max_severity,
       CASE WHEN bool_and(is_old) THEN 'kept'
            WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT *, received_at < TIMESTAMP '2021-07-01' AS is_old FROM person_fields)
WHERE fault IS NULL
GROUP BY num_acc
