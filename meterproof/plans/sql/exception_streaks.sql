WITH starts AS (
    SELECT *, lag(read_date) OVER (PARTITION BY mtr_number ORDER BY read_date) IS DISTINCT FROM read_date - 1 AS opens
    FROM meter_days WHERE flagged
)
SELECT mtr_number, min(read_date) AS first_date, max(read_date) AS last_date, count(*) AS day_count,
       min(blp_cnt) AS lowest_blp_cnt
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mtr_number ORDER BY read_date) AS streak FROM starts)
GROUP BY mtr_number, streak
HAVING count(*) >= 2
