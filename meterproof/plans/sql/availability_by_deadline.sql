SELECT read_date, hes_vendor_id, count(*) AS expected_slots,
       count(*) FILTER (loaded <= slot_start + INTERVAL 8 HOUR) AS within_8h,
       count(*) FILTER (loaded <= slot_start + INTERVAL 24 HOUR) AS within_24h,
       count(*) FILTER (loaded <= slot_start + INTERVAL 72 HOUR) AS within_72h,
       count(loaded) AS ever_loaded
FROM run_slots
LEFT JOIN (SELECT mtr_number, slot_start, min(loaded_at) AS loaded FROM slotted_mdm GROUP BY ALL)
     USING (mtr_number, slot_start)
GROUP BY ALL
