SELECT victim, injury, count(*) AS n,
       quantile_disc(years, 0.25)::INTEGER AS age_p25,
       quantile_disc(years, 0.5)::INTEGER AS age_p50,
       quantile_disc(years, 0.75)::INTEGER AS age_p75
FROM (SELECT *, year::BIGINT - year_born AS years FROM build_details)
WHERE year_born <> 0 AND years BETWEEN 0 AND 119
GROUP BY victim, injury
