SELECT month, count(*) AS ct, row_number() OVER (ORDER BY count(*) DESC, month)::INTEGER AS rn
FROM build_details
GROUP BY month
