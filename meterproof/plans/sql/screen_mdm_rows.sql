SELECT loaded_at::DATE AS load_date,
       CASE WHEN coalesce(mtr_number, '') = '' THEN 'no_meter'
            WHEN registered IS NULL THEN 'unknown_meter'
            WHEN read_date IS NULL THEN 'bad_day_key'
            WHEN lp_time IS NULL THEN 'no_time'
            WHEN lp_time::DATE <> read_date THEN 'other_day'
            WHEN lp_time <> time_bucket(INTERVAL 15 MINUTE, lp_time) THEN 'off_grid'
            ELSE 'clean' END AS verdict,
       count(*) AS row_count, count(DISTINCT mtr_number) AS meters
FROM mdm LEFT JOIN (SELECT DISTINCT mtr_number, true AS registered FROM meter_master) USING (mtr_number)
GROUP BY ALL
