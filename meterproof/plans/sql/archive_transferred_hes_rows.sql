WITH downstream AS (
    SELECT DISTINCT mtr_number, read_date, lp_time AS meter_time, true AS transferred FROM mdm WHERE lp_time IS NOT NULL
),
judged AS (
    SELECT meter_number, read_date, count(*) AS n_rows,
           CASE WHEN meter_number IS NULL OR read_date IS NULL THEN 'unplaced'
                WHEN read_date >= DATE '2026-05-22' THEN 'recent'
                WHEN coalesce(n_times, 0) < 96 AND coalesce(n_times, 0) <> 48 THEN 'incomplete'
                WHEN bool_or(ok AND transferred IS NULL) THEN 'untransferred' ELSE 'archived' END AS disposition
    FROM hes
    LEFT JOIN downstream USING (mtr_number, read_date, meter_time)
    LEFT JOIN (SELECT mtr_number, read_date, count(*) AS n_times FROM downstream GROUP BY ALL) USING (mtr_number, read_date)
    GROUP BY meter_number, read_date, n_times
)
SELECT meter_number, read_date, disposition, IF(disposition = 'archived', 0, n_rows) AS kept_rows,
       n_rows - kept_rows AS archived_rows
FROM judged
