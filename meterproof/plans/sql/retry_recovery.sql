WITH attempts AS (
    SELECT read_date, hes_vendor_id, mtr_number, meter_time,
           min(received_at) FILTER (ok) AS success, min(received_at) FILTER (NOT ok) AS failure
    FROM hes JOIN active USING (mtr_number) WHERE meter_time IS NOT NULL GROUP BY ALL
)
SELECT read_date, hes_vendor_id, count(*) AS failed_first, count(success) AS recovered,
       avg((epoch_us(success) - epoch_us(failure)) / 1e6) AS mean_recovery_seconds
FROM attempts
WHERE failure < success OR success IS NULL
GROUP BY ALL
