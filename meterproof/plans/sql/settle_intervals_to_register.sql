WITH bounds AS (
    SELECT mtr_number, read_date AS opens, lead(read_date) OVER in_order AS closes,
           lead(register_wh) OVER in_order - register_wh AS advance_wh
    FROM registers WINDOW in_order AS (PARTITION BY mtr_number ORDER BY read_date)
),
periods AS (
    SELECT p.mtr_number, opens, closes, advance_wh - coalesce(sum(energy_wh), 0) AS remainder,
           (closes - opens) * quota - count(energy_wh) AS valueless
    FROM bounds p JOIN active USING (mtr_number)
    LEFT JOIN slot_values v ON v.mtr_number = p.mtr_number AND slot_start >= opens AND slot_start < closes
    GROUP BY p.mtr_number, opens, closes, advance_wh, quota
)
SELECT s.mtr_number, s.slot_start, coalesce(energy_wh, remainder / valueless)::DOUBLE AS settled_wh,
       CASE WHEN energy_wh IS NOT NULL THEN 'measured' WHEN remainder IS NOT NULL THEN 'register'
            ELSE 'open' END AS basis
FROM run_slots s
LEFT JOIN slot_values USING (mtr_number, slot_start)
LEFT JOIN periods p ON p.mtr_number = s.mtr_number AND read_date >= opens AND read_date < closes AND remainder >= 0
