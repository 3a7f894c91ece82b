WITH shortfalls AS (
    SELECT hes_vendor_id, mtr_number, greatest(slots - coalesce(blp_cnt, 0), 0) AS short
    FROM (SELECT read_date, mtr_number, hes_vendor_id, count(*) AS slots FROM run_slots GROUP BY ALL)
    LEFT JOIN mdm_counts USING (read_date, mtr_number)
)
SELECT hes_vendor_id, (row_number() OVER (PARTITION BY hes_vendor_id ORDER BY sum(short) DESC, mtr_number))::INT AS place,
       mtr_number, sum(short)::BIGINT AS missing_intervals, count(*) AS short_days
FROM shortfalls
WHERE short > 0
GROUP BY hes_vendor_id, mtr_number
QUALIFY place <= 20
