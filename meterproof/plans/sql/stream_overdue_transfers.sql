SELECT mtr_number, meter_time, first_received_at
FROM transfers
WHERE first_loaded_at IS NULL OR first_loaded_at > first_received_at + INTERVAL 6 HOUR
