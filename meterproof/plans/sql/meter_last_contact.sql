SELECT mtr_number, last_hes_time, last_mdm_time,
       CASE WHEN last_hes_time IS NULL THEN 'never'
            WHEN last_hes_time < TIMESTAMP '2026-05-24' THEN 'silent'
            WHEN last_mdm_time IS NULL OR last_mdm_time < last_hes_time - INTERVAL 1 HOUR THEN 'mdm_behind'
            ELSE 'current' END AS standing
FROM active
LEFT JOIN (SELECT mtr_number, max(meter_time) AS last_hes_time FROM readings
           WHERE meter_time < TIMESTAMP '2026-05-25' GROUP BY ALL) USING (mtr_number)
LEFT JOIN (SELECT mtr_number, max(lp_time) AS last_mdm_time FROM intervals
           WHERE lp_time < TIMESTAMP '2026-05-25' GROUP BY ALL) USING (mtr_number)
