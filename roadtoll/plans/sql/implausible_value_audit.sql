WITH earliest AS (
    SELECT office, received_at, if(year = 0, 1904, year) AS y, if(month = 0, 1, month) AS m,
           if(day = 0, 1, day) AS d
    FROM characteristic_fields WHERE fault IS NULL
), tested AS (
    SELECT office, 'impossible_hour' AS problem, hr < 0 OR hr > 23 AS found
    FROM characteristic_fields WHERE fault IS NULL
    UNION ALL
    SELECT office, 'impossible_date',
           CASE WHEN y < 1900 OR y > year(received_at) OR m NOT BETWEEN 1 AND 12 THEN true
                WHEN d NOT BETWEEN 1 AND day(last_day(make_date(y, m, 1))) THEN true
                ELSE make_date(y, m, d) > received_at END
    FROM earliest
    UNION ALL
    SELECT office, 'impossible_birth_year',
           year_born <> 0 AND (year_born < 1900 OR year_born > year(received_at))
    FROM person_fields WHERE fault IS NULL
)
SELECT office, problem, count(*) FILTER (found) AS n, 100 * n / count(*) AS pct
FROM tested
GROUP BY office, problem
HAVING n > 0
