WITH counted AS (
    SELECT mtr_number, hes_cnt, blp_cnt + has_null_time::INT AS with_null,
           hes_cnt IS NOT NULL AND with_null < 96 AND with_null <> 48 AS listed
    FROM meter_days WHERE read_date = DATE '2026-05-17'
)
SELECT mtr_number, hes_cnt, with_null AS blp_cnt,
       CASE WHEN listed THEN row_number() OVER (PARTITION BY listed ORDER BY mtr_number) END AS rn
FROM counted
