WITH placed AS (
    SELECT road, min(1000 * no_of_upstream::BIGINT + distance_from_upstream) AS metre,
           num_acc IN (SELECT num_acc FROM ingest_persons WHERE injury IN (3, 4)) AS serious
    FROM ingest_places_quoted
    WHERE road_category BETWEEN 1 AND 3 AND road <> ''
      AND no_of_upstream >= 0 AND distance_from_upstream >= 0
      AND (no_of_upstream > 0 OR distance_from_upstream > 0)
    GROUP BY road, num_acc
), stretches AS (
    SELECT s.road, s.metre AS start_m, count(*) AS accidents,
           count(*) FILTER (p.serious) AS serious_accidents
    FROM (SELECT DISTINCT road, metre FROM placed WHERE serious) s
    JOIN placed p ON p.road = s.road AND p.metre BETWEEN s.metre AND s.metre + 999
    GROUP BY s.road, s.metre
)
SELECT *
FROM stretches s
WHERE serious_accidents >= 3 AND NOT EXISTS (
    SELECT 1 FROM stretches rival
    WHERE rival.road = s.road AND abs(rival.start_m - s.start_m) <= 999
      AND (rival.serious_accidents > s.serious_accidents
           OR rival.serious_accidents = s.serious_accidents AND rival.start_m < s.start_m))
