SELECT meter_number, meter_time, read_date,
       first(energy_wh ORDER BY received_at DESC, energy_wh DESC NULLS LAST) AS energy_wh,
       min(received_at) AS first_received_at, count(*) AS copies
FROM hes
WHERE ok AND meter_number IS NOT NULL AND meter_time IS NOT NULL
GROUP BY ALL
