SELECT read_date, mtr_number, blp_cnt FROM run_meter_days WHERE blp_cnt IS NOT NULL
