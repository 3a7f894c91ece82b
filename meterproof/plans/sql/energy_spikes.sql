SELECT v.mtr_number, v.slot_start, v.energy_wh, (earlier.energy_wh + later.energy_wh) / 2 AS expected_wh
FROM slot_values v
JOIN slot_values earlier
  ON earlier.mtr_number = v.mtr_number AND earlier.slot_start = v.slot_start - to_minutes(v.slot_minutes)
JOIN slot_values later
  ON later.mtr_number = v.mtr_number AND later.slot_start = v.slot_start + to_minutes(v.slot_minutes)
WHERE v.energy_wh >= 5 * greatest(earlier.energy_wh, later.energy_wh)
  AND v.energy_wh >= 100 + greatest(earlier.energy_wh, later.energy_wh)
