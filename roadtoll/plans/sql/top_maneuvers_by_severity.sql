SELECT max_severity, maneuver, count(*) AS ct,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY max_severity) AS pct,
       row_number() OVER (PARTITION BY max_severity ORDER BY count(*) DESC, maneuver)::INTEGER AS rn
FROM build_details
GROUP BY max_severity, maneuver
QUALIFY rn <= 10
