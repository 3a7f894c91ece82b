WITH checks AS (
    SELECT read_date, moment, moment::DATE AS check_date
    FROM generate_series(TIMESTAMP '2026-05-18 06:00', TIMESTAMP '2026-05-27 06:00', INTERVAL 1 DAY) AS t(moment)
    JOIN run_days ON read_date < moment::DATE
),
reported AS (
    SELECT DISTINCT read_date, mtr_number, check_date
    FROM hes JOIN checks USING (read_date) WHERE ok AND received_at < moment
),
incomplete AS (
    SELECT read_date, mtr_number, check_date
    FROM mdm JOIN checks USING (read_date) WHERE loaded_at < moment
    GROUP BY read_date, mtr_number, check_date
    HAVING count(DISTINCT lp_time) < 96 AND count(DISTINCT lp_time) <> 48
)
SELECT read_date, mtr_number, min(check_date) AS first_flagged_on, max(check_date) AS last_flagged_on,
       count(*) AS times_flagged, max(check_date) = DATE '2026-05-27' AS still_open
FROM reported JOIN incomplete USING (read_date, mtr_number, check_date) JOIN active USING (mtr_number)
GROUP BY ALL
