WITH states AS (
    SELECT mtr_number, changed_at, first(activates ORDER BY change_id DESC) AS is_active
    FROM valid_changes GROUP BY ALL
    UNION ALL
    SELECT mtr_number, NULL, true FROM active
),
switches AS (
    SELECT * FROM states
    QUALIFY is_active <> lag(is_active, 1, false) OVER (PARTITION BY mtr_number ORDER BY changed_at NULLS FIRST)
)
SELECT mtr_number, (count(*) FILTER (is_active) OVER in_order)::INT AS period_no,
       changed_at AS active_from, lead(changed_at) OVER in_order AS active_to
FROM switches
WINDOW in_order AS (PARTITION BY mtr_number ORDER BY changed_at NULLS FIRST)
QUALIFY is_active
