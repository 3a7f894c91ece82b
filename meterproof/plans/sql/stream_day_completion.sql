SELECT read_date, mtr_number, quota, min(loaded_at) AS completed_at
FROM mdm JOIN active USING (mtr_number)
WHERE read_date IS NOT NULL AND lp_time IS NOT NULL
GROUP BY read_date, mtr_number, quota, lp_time
QUALIFY row_number() OVER (PARTITION BY read_date, mtr_number ORDER BY min(loaded_at)) = quota
