WITH known AS (
    SELECT bill.read_date, at_closing, mtr_number, slot_start,
           first(energy_wh ORDER BY loaded_at DESC, energy_wh DESC) AS energy_wh
    FROM slotted_mdm, run_days bill, (VALUES (true), (false)) views(at_closing)
    WHERE energy_wh BETWEEN 0 AND 100000 AND abs(lp_time::DATE - bill.read_date) <= 1
      AND (NOT at_closing OR loaded_at < bill.read_date + INTERVAL 30 HOUR)
    GROUP BY ALL
),
billed AS (
    SELECT s.read_date, s.mtr_number, s.slot_start, s.at_closing,
           CASE WHEN a.slot_start = s.slot_start THEN a.energy_wh END AS measured_wh,
           CASE WHEN a.slot_start = s.slot_start THEN a.energy_wh
                WHEN b.slot_start - a.slot_start <= to_minutes(5 * s.slot_minutes)
                THEN a.energy_wh + (b.energy_wh - a.energy_wh)
                     * epoch(s.slot_start - a.slot_start) / epoch(b.slot_start - a.slot_start)
                ELSE 0 END AS billed_wh
    FROM (SELECT * FROM run_slots, (VALUES (true), (false)) views(at_closing)) s
    ASOF LEFT JOIN known a ON a.read_date = s.read_date AND a.at_closing = s.at_closing
                          AND a.mtr_number = s.mtr_number AND s.slot_start >= a.slot_start
    ASOF LEFT JOIN known b ON b.read_date = s.read_date AND b.at_closing = s.at_closing
                          AND b.mtr_number = s.mtr_number AND s.slot_start <= b.slot_start
)
SELECT read_date, mtr_number,
       count(*) FILTER (closed.measured_wh <> final.measured_wh) AS corrected,
       count(final.measured_wh) - count(closed.measured_wh) AS added,
       sum(closed.billed_wh) AS closed_wh, sum(final.billed_wh) AS total_wh, total_wh - closed_wh AS change_wh
FROM billed closed JOIN billed final USING (read_date, mtr_number, slot_start)
WHERE closed.at_closing AND NOT final.at_closing
GROUP BY read_date, mtr_number
HAVING abs(change_wh) > 0.001
