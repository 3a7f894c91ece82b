WITH timed AS (
    SELECT lp_time::DATE AS read_date, mtr_number, count(*) AS intervals FROM intervals GROUP BY ALL
)
SELECT read_date, mtr_number, blp_cnt, coalesce(intervals, 0) AS timed_cnt,
       timed_cnt = 48 OR timed_cnt >= 96 AS explained
FROM run_meter_days LEFT JOIN timed USING (read_date, mtr_number)
WHERE flagged AND timed_cnt <> blp_cnt
