SELECT i.mtr_number, i.lp_time, count(h.ok) AS failed_rows, i.first_loaded_at
FROM intervals i LEFT JOIN hes h ON h.mtr_number = i.mtr_number AND h.meter_time = i.lp_time
GROUP BY i.mtr_number, i.lp_time, i.first_loaded_at
HAVING bool_or(h.ok) IS NOT TRUE
