WITH matches AS (
    SELECT r.read_date, r.mtr_number, (epoch_us(r.meter_time) - epoch_us(i.lp_time)) / 1e6 AS seconds
    FROM readings r
    LEFT JOIN intervals i ON i.mtr_number = r.mtr_number
         AND i.lp_time BETWEEN r.meter_time - INTERVAL 450 SECOND AND r.meter_time + INTERVAL 450 SECOND
    QUALIFY row_number() OVER (PARTITION BY r.mtr_number, r.meter_time ORDER BY abs(seconds), i.lp_time) = 1
)
SELECT read_date, mtr_number, count(*) FILTER (seconds = 0) AS same_time, count(*) FILTER (seconds <> 0) AS shifted,
       count(*) FILTER (seconds IS NULL) AS unmatched, avg(seconds) FILTER (seconds <> 0) AS mean_offset_seconds
FROM matches
GROUP BY ALL
HAVING shifted > 0
