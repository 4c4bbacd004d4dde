SELECT hr, count(*) AS ct, row_number() OVER (ORDER BY count(*) DESC, hr)::INTEGER AS rn
FROM build_details
GROUP BY hr
