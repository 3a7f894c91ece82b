SELECT day::DATE AS read_date, strftime(day, '%Y%m%d') AS day_key, day(day)::INT AS slot_number,
       (SELECT count(*) FROM active) AS active_meters,
       count(hes_cnt) AS hes_rows, count(blp_cnt) AS mdm_rows, count(rn) AS exception_rows
FROM generate_series(DATE '2026-05-01', DATE '2026-05-31', INTERVAL 1 DAY) AS days(day)
LEFT JOIN meter_days m ON m.read_date = day::DATE
GROUP BY day
