WITH lacking AS (
    SELECT r.read_date, r.mtr_number, count(*) AS times
    FROM readings r
    ANTI JOIN mdm m ON m.mtr_number = r.mtr_number AND m.read_date = r.read_date AND m.lp_time = r.meter_time
    GROUP BY ALL
)
SELECT read_date, mtr_number, blp_cnt AS blp_cnt_before, coalesce(times, 0) AS inserted,
       blp_cnt + inserted AS blp_cnt_after, blp_cnt_after < 96 AND blp_cnt_after <> 48 AS still_flagged
FROM run_meter_days LEFT JOIN lacking USING (read_date, mtr_number)
WHERE flagged
