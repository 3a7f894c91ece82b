WITH bounds AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
                THEN try_strptime(start_date, '%Y%m%d')::DATE END AS first_day,
           CASE WHEN regexp_full_match(end_date, '[0-9]{8}') AND end_date >= '0001'
                THEN try_strptime(end_date, '%Y%m%d')::DATE END AS last_day
    FROM run_requests
),
judged AS (
    SELECT *,
           CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                WHEN first_day > last_day THEN 'reversed'
                WHEN list_unique([day(d) FOR d IN generate_series(first_day, last_day, INTERVAL 1 DAY)])
                     <= last_day - first_day THEN 'slot_clash'
                ELSE 'accepted' END AS verdict
    FROM bounds
),
served AS (
    SELECT request_id, (last_day - first_day + 1)::INT AS day_count, count(hes_cnt) AS hes_rows,
           count(blp_cnt) AS mdm_rows, count(rn) AS exception_rows
    FROM judged LEFT JOIN meter_days ON read_date BETWEEN first_day AND last_day
    WHERE verdict = 'accepted'
    GROUP BY ALL
)
SELECT request_id, verdict, day_count, hes_rows, mdm_rows, exception_rows
FROM judged LEFT JOIN served USING (request_id)
