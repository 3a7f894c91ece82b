SELECT hes_vendor_id, window_start, count(*) AS row_count, count(*) FILTER (NOT ok) AS failed_rows,
       failed_rows / row_count AS failure_share
FROM (
    SELECT hes_vendor_id, ok,
           time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM hes JOIN active USING (mtr_number)
)
GROUP BY hes_vendor_id, window_start
