SELECT read_date, mtr_number, hes_cnt, blp_cnt,
       CASE WHEN blp_cnt IS NULL THEN 'hes_only' WHEN hes_cnt IS NULL THEN 'mdm_only'
            WHEN blp_cnt = hes_cnt THEN 'equal' WHEN blp_cnt < hes_cnt THEN 'mdm_short'
            ELSE 'mdm_over' END AS verdict,
       coalesce(hes_cnt, 0) - coalesce(blp_cnt, 0) AS difference, flagged
FROM meter_days
