WITH first_lines AS (
    SELECT try_cast(concat_ws('-', year, month, day) AS DATE) AS accident_date, num_acc,
           min(received_at)::DATE AS first_received
    FROM characteristic_fields
    WHERE fault IS NULL
      AND year BETWEEN 1900 AND 2099 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
    GROUP BY ALL
)
SELECT accident_date, count(*) AS accidents,
       count(*) FILTER (first_received - accident_date > 30) AS late_accidents
FROM first_lines
WHERE accident_date IS NOT NULL
GROUP BY accident_date
