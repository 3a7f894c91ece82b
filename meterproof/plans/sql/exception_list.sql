SELECT read_date, mtr_number, rn FROM run_meter_days WHERE flagged
