SELECT read_date, mtr_number, hes_vendor_id, count(*) OVER stratum AS stratum_size,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM run_meter_days
WHERE flagged
WINDOW stratum AS (PARTITION BY read_date, hes_vendor_id)
QUALIFY row_number() OVER (stratum ORDER BY sha256(strftime(read_date, '%Y%m%d') || ':' || mtr_number)) <= 5
