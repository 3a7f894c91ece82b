SELECT hes_cnt, blp_cnt, count(*) AS meter_days, count(DISTINCT mtr_number) AS meters,
       count(*) / (SELECT count(*) FROM meter_days) AS share
FROM meter_days
GROUP BY hes_cnt, blp_cnt
