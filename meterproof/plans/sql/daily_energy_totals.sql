WITH slots AS (
    SELECT s.read_date, s.mtr_number, own.energy_wh,
           CASE WHEN own.energy_wh IS NULL AND b.slot_start - a.slot_start <= to_minutes(5 * s.slot_minutes)
                THEN a.energy_wh + (b.energy_wh - a.energy_wh)
                     * epoch(s.slot_start - a.slot_start) / epoch(b.slot_start - a.slot_start) END AS estimate_wh
    FROM run_slots s
    LEFT JOIN slot_values own ON own.mtr_number = s.mtr_number AND own.slot_start = s.slot_start
    ASOF LEFT JOIN slot_values a ON a.mtr_number = s.mtr_number AND s.slot_start >= a.slot_start
    ASOF LEFT JOIN slot_values b ON b.mtr_number = s.mtr_number AND s.slot_start <= b.slot_start
)
SELECT read_date, mtr_number, count(energy_wh) AS measured_slots, count(estimate_wh) AS estimated_slots,
       coalesce(sum(energy_wh), 0)::BIGINT AS measured_wh, coalesce(sum(estimate_wh), 0) AS estimated_wh,
       count(*) - measured_slots - estimated_slots AS missing_slots,
       CASE WHEN missing_slots > 0 THEN 'incomplete' WHEN estimated_slots > 0 THEN 'estimated'
            ELSE 'measured' END AS grade,
       measured_wh + estimated_wh AS total_wh
FROM slots
GROUP BY read_date, mtr_number
