WITH by_three (equipment, code, n_three, pct_three) AS (
    SELECT 'with', * FROM share_any_equipment
    UNION ALL
    SELECT 'without', * FROM share_no_equipment
), by_first (equipment, code, n_first, pct_first) AS (
    SELECT 'with', * FROM share_first_equipment
    UNION ALL
    SELECT 'without', * FROM share_no_first_equipment
)
SELECT equipment, code, n_three, pct_three, n_first, pct_first,
       coalesce(abs(pct_three - pct_first) < 0.000001, false) AS agrees
FROM by_three FULL JOIN by_first USING (equipment, code)
