SELECT mtr_number,
       CASE WHEN meter_time > received_at THEN 'ahead' ELSE 'behind' END AS direction,
       count(DISTINCT meter_time) AS readings,
       min(meter_time) AS earliest_meter_time, max(meter_time) AS latest_meter_time,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       hes_vendor_id
FROM hes JOIN active USING (mtr_number)
WHERE ok AND meter_time NOT BETWEEN received_at - INTERVAL 90 DAY AND received_at + INTERVAL 1 DAY
GROUP BY ALL
