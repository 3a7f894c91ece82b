WITH fates AS (
    SELECT read_date, mtr_number,
           CASE WHEN loaded THEN 'loaded' WHEN ok THEN 'lost' WHEN NOT ok THEN 'failed' ELSE 'unsent' END AS fate
    FROM run_slots
    SEMI JOIN (SELECT * FROM meter_days WHERE flagged) USING (read_date, mtr_number)
    LEFT JOIN (SELECT DISTINCT read_date, mtr_number, slot_start, true AS loaded FROM slotted_mdm)
         USING (read_date, mtr_number, slot_start)
    LEFT JOIN hes_slots USING (mtr_number, slot_start)
)
SELECT read_date, mtr_number,
       count(*) FILTER (fate = 'loaded') AS in_mdm, count(*) FILTER (fate = 'lost') AS lost_in_transfer,
       count(*) FILTER (fate = 'failed') AS failed_upstream, count(*) FILTER (fate = 'unsent') AS never_sent
FROM fates
GROUP BY ALL
