SELECT read_date, mtr_number, hes_cnt FROM run_meter_days WHERE hes_cnt IS NOT NULL
