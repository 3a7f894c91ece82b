SELECT slot_table, mtr_number, figure
FROM slot_rows
WHERE read_date IN (DATE '2026-04-16', DATE '2026-06-23', DATE '2026-05-24')
   OR read_date BETWEEN DATE '2026-05-17' AND DATE '2026-05-22'
