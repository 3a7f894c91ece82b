SELECT r.mtr_number, r.meter_time, r.read_date, r.hes_vendor_id, r.first_received_at
FROM readings r
ANTI JOIN mdm m ON m.mtr_number = r.mtr_number AND m.read_date = r.read_date AND m.lp_time = r.meter_time
WHERE r.read_date IN (SELECT read_date FROM run_days)
