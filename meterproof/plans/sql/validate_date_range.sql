SELECT read_date, mtr_number, hes_cnt, blp_cnt, rn FROM run_meter_days
