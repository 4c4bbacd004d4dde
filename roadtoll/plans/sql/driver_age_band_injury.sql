WITH drivers AS (
    SELECT gender, injury, year::BIGINT - year_born AS years,
           if(year_born = 0 OR years NOT BETWEEN 0 AND 119, -1, years // 10 * 10)::INTEGER
               AS age_band
    FROM build_details
    WHERE victim = 1
)
SELECT age_band, gender, injury, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY age_band, gender) AS pct
FROM drivers
GROUP BY age_band, gender, injury
