SELECT mtr_number,
       max(blp_cnt) FILTER (day(read_date) = 17) AS day17, max(blp_cnt) FILTER (day(read_date) = 18) AS day18,
       max(blp_cnt) FILTER (day(read_date) = 19) AS day19, max(blp_cnt) FILTER (day(read_date) = 20) AS day20,
       max(blp_cnt) FILTER (day(read_date) = 21) AS day21, max(blp_cnt) FILTER (day(read_date) = 22) AS day22,
       max(blp_cnt) FILTER (day(read_date) = 23) AS day23, max(blp_cnt) FILTER (day(read_date) = 24) AS day24,
       count(*) FILTER (flagged) AS flagged_days
FROM run_meter_days
GROUP BY mtr_number
HAVING flagged_days > 0
