SELECT light, max_severity, ct
FROM freq_light_severity
