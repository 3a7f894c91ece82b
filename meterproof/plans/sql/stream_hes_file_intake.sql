SELECT meter_number, meter_time, first_received_at FROM delivered_readings
