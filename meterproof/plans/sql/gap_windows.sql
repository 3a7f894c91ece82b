WITH marked AS (
    SELECT mtr_number, slot_start, slot_minutes, ok, filled,
           count(filled) OVER (PARTITION BY mtr_number ORDER BY slot_start) AS filled_so_far
    FROM run_slots
    LEFT JOIN (SELECT DISTINCT mtr_number, slot_start, true AS filled FROM slotted_mdm) USING (mtr_number, slot_start)
    LEFT JOIN hes_slots USING (mtr_number, slot_start)
)
SELECT mtr_number, min(slot_start) AS gap_start, max(slot_start + to_minutes(slot_minutes)) AS gap_end,
       count(*) AS slots, count(*) FILTER (ok) AS slots_in_hes
FROM marked
WHERE filled IS NULL
GROUP BY mtr_number, filled_so_far
