WITH totals AS (
    SELECT ['vendor_day', 'vendor', 'day', 'total'][grouping(hes_vendor_id, read_date) + 1] AS grain,
           hes_vendor_id, read_date, count(*) AS pairs, count(hes_cnt) AS with_hes, count(blp_cnt) AS with_mdm,
           count(*) FILTER (flagged) AS flagged_days, count(DISTINCT mtr_number) FILTER (flagged) AS flagged_meters
    FROM (SELECT DISTINCT read_date, mtr_number, hes_vendor_id FROM run_slots)
    LEFT JOIN any_meter_days USING (read_date, mtr_number)
    GROUP BY CUBE (hes_vendor_id, read_date)
)
SELECT grain, hes_vendor_id, read_date, vendor_name, pairs AS meter_days, with_hes, with_mdm, flagged_days,
       flagged_meters
FROM totals LEFT JOIN hes_vendors USING (hes_vendor_id)
WHERE pairs > 0
