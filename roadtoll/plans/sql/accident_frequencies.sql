SELECT factor, code, max_severity, count(*) AS person_rows, count(DISTINCT num_acc) AS accidents
FROM (UNPIVOT build_details ON month, hr, light, atmospheric_condition, surface_condition, maneuver
      INTO NAME factor VALUE code)
GROUP BY ALL
