SELECT read_date, mtr_number, blp_cnt,
       CASE WHEN blp_cnt < 48 THEN 'under_48' ELSE '49_to_95' END AS band,
       CASE WHEN blp_cnt < 48 THEN 48 ELSE 96 END - blp_cnt AS short_by
FROM meter_days
WHERE blp_cnt < 96 AND blp_cnt <> 48
