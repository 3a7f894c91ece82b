WITH weeks AS (
    SELECT mtr_number, quota, unnest(generate_series(DATE '2026-05-20', DATE '2026-05-25', INTERVAL 1 DAY))::DATE AS ends
    FROM active
)
SELECT ends AS read_date, w.mtr_number, sum(least(coalesce(blp_cnt, 0), quota))::BIGINT AS intervals,
       count(*) FILTER (blp_cnt >= quota) AS full_days,
       sum(least(coalesce(blp_cnt, 0), quota)) / (7 * quota) AS completeness
FROM weeks w LEFT JOIN mdm_counts c ON c.mtr_number = w.mtr_number AND c.read_date BETWEEN ends - 6 AND ends
GROUP BY ends, w.mtr_number, quota
