SELECT num_acc, ct, max_severity
FROM rollup_accident
