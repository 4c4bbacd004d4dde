WITH kept AS (
    SELECT victim, vehicle_type, road_category, injury >= 3 AS serious,
           safety_equipment_1 > 0 OR safety_equipment_2 > 0 OR safety_equipment_3 > 0 AS equipped
    FROM build_details
    WHERE injury BETWEEN 1 AND 4
      AND (equipped OR safety_equipment_1 = 0 AND safety_equipment_2 = 0 AND safety_equipment_3 = 0)
), strata AS (
    SELECT victim, count(*) AS t,
           count(*) FILTER (equipped AND serious) AS a,
           count(*) FILTER (equipped AND NOT serious) AS b,
           count(*) FILTER (NOT equipped AND serious) AS c,
           count(*) FILTER (NOT equipped AND NOT serious) AS d
    FROM kept
    GROUP BY victim, vehicle_type, road_category
)
SELECT victim, sum(t)::BIGINT AS n,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / t) / nullif(sum(b * c / t), 0) AS adjusted_odds_ratio
FROM strata
GROUP BY victim
