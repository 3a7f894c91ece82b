WITH spacings AS (
    SELECT mtr_number,
           (epoch_us(meter_time) - epoch_us(lag(meter_time) OVER (PARTITION BY mtr_number ORDER BY meter_time))
            + 30000000) // 60000000 AS minutes
    FROM readings
),
modes AS (
    SELECT mtr_number, first(minutes ORDER BY times DESC, minutes) AS observed_minutes, max(times) / sum(times) AS support
    FROM (SELECT mtr_number, minutes, count(*) AS times FROM spacings WHERE minutes IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT modes.*, declared_minutes, coalesce(observed_minutes = declared_minutes, false) AS agrees
FROM modes JOIN active USING (mtr_number)
