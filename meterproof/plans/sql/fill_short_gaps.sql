WITH gaps AS (
    SELECT *, lead(energy_wh) OVER in_order AS next_wh,
           date_diff('minute', slot_start, lead(slot_start) OVER in_order) // slot_minutes - 1 AS length
    FROM slot_values
    WINDOW in_order AS (PARTITION BY mtr_number ORDER BY slot_start)
)
SELECT mtr_number, slot_start + to_minutes(slot_minutes * step) AS slot_start, length::INT AS gap_slots,
       energy_wh + (next_wh - energy_wh) * step / (length + 1) AS estimate_wh
FROM (SELECT *, unnest(generate_series(1, length)) AS step FROM gaps WHERE length BETWEEN 1 AND 4)
