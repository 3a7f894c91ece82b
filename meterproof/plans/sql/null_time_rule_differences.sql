SELECT read_date, mtr_number, blp_cnt, blp_cnt + 1 AS blp_cnt_with_null,
       CASE WHEN flagged THEN 'null_ignored' ELSE 'null_counted' END AS flagged_when
FROM meter_days
WHERE hes_cnt IS NOT NULL AND has_null_time AND flagged <> (blp_cnt + 1 < 96 AND blp_cnt + 1 <> 48)
