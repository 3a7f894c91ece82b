WITH intervals AS (
    SELECT slot_start::DATE AS read_date, mtr_number, sum(energy_wh) AS energy_wh, count(*) AS valued
    FROM slot_values GROUP BY ALL
),
advances AS (
    SELECT a.read_date, a.mtr_number, b.register_wh - a.register_wh AS advance_wh
    FROM registers a JOIN registers b ON b.mtr_number = a.mtr_number AND b.read_date = a.read_date + 1
)
SELECT read_date, mtr_number, coalesce(energy_wh, 0)::BIGINT AS interval_wh,
       quota - coalesce(valued, 0) AS missing_slots, advance_wh,
       CASE WHEN advance_wh IS NULL THEN 'no_register' WHEN advance_wh < 0 THEN 'register_fell'
            WHEN interval_wh > advance_wh + 100 THEN 'over' WHEN missing_slots > 0 THEN 'incomplete'
            WHEN interval_wh < advance_wh - 100 THEN 'under' ELSE 'pass' END AS verdict
FROM (SELECT * FROM intervals FULL JOIN advances USING (read_date, mtr_number)) JOIN active USING (mtr_number)
