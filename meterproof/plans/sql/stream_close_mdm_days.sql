SELECT read_date, mtr_number, count(DISTINCT lp_time) FILTER (loaded_at < read_date + INTERVAL 30 HOUR) AS blp_cnt,
       count(*) FILTER (loaded_at >= read_date + INTERVAL 30 HOUR) AS late_rows
FROM mdm JOIN active USING (mtr_number)
WHERE read_date IS NOT NULL
GROUP BY ALL
