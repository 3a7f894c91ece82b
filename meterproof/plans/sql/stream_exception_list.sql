SELECT read_date, mtr_number, hes_cnt, blp_cnt FROM meter_days WHERE flagged
