SELECT 'with' AS equipment, * FROM share_any_equipment
UNION ALL
SELECT 'without', * FROM share_no_equipment
