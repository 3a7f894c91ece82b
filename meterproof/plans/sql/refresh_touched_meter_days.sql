WITH old_hes AS (
    SELECT read_date, mtr_number, count(DISTINCT meter_time) AS old_hes_cnt
    FROM hes WHERE ok AND received_at < TIMESTAMP '2026-05-24' GROUP BY ALL
),
old_mdm AS (
    SELECT read_date, mtr_number, count(DISTINCT lp_time) AS old_blp_cnt
    FROM mdm WHERE loaded_at < TIMESTAMP '2026-05-24' GROUP BY ALL
)
SELECT read_date, mtr_number, old_hes_cnt, old_blp_cnt,
       coalesce(old_hes_cnt IS NOT NULL AND old_blp_cnt < 96 AND old_blp_cnt <> 48, false) AS was_flagged,
       hes_cnt, blp_cnt, flagged
FROM meter_days LEFT JOIN old_hes USING (read_date, mtr_number) LEFT JOIN old_mdm USING (read_date, mtr_number)
WHERE old_hes_cnt IS DISTINCT FROM hes_cnt OR old_blp_cnt IS DISTINCT FROM blp_cnt
