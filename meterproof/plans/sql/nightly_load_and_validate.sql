WITH upstream AS (
    SELECT meter_time::DATE AS read_date, meter_number AS mtr_number, count(*) AS hes_cnt
    FROM (SELECT meter_number, meter_time FROM hes WHERE ok
          UNION SELECT meter_number, meter_time FROM delivered_readings)
    GROUP BY ALL
)
SELECT read_date, mtr_number, hes_cnt, blp_cnt, row_number() OVER (PARTITION BY read_date ORDER BY mtr_number) AS rn
FROM upstream JOIN mdm_counts USING (read_date, mtr_number) JOIN run_days USING (read_date)
WHERE blp_cnt < 96 AND blp_cnt <> 48
  AND mtr_number IN (SELECT mtr_number FROM merged_registry
                     WHERE record_status = 1 AND mtr_installed_date IS NOT NULL AND mtr_entry_type = 'smart')
