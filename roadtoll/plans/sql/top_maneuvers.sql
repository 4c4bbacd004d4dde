SELECT maneuver, count(*) AS ct,
       row_number() OVER (ORDER BY count(*) DESC, maneuver)::INTEGER AS rn
FROM build_details
GROUP BY maneuver
QUALIFY rn <= 10
