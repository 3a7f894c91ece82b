WITH upstream AS (
    SELECT mtr_number, meter_time, first(energy_wh ORDER BY received_at DESC, energy_wh DESC)::BIGINT AS sent
    FROM hes WHERE ok AND energy_wh IS NOT NULL GROUP BY ALL
),
downstream AS (
    SELECT mtr_number, lp_time AS meter_time, first(energy_wh ORDER BY loaded_at DESC, energy_wh DESC)::BIGINT AS kept
    FROM mdm WHERE energy_wh IS NOT NULL GROUP BY ALL
)
SELECT meter_time::DATE AS read_date, mtr_number, count(*) AS pairs, count(*) FILTER (sent <> kept) AS differing,
       sum(sent)::BIGINT AS hes_wh, sum(kept)::BIGINT AS mdm_wh, max(abs(sent - kept)) AS largest_difference_wh
FROM upstream JOIN downstream USING (mtr_number, meter_time) JOIN active USING (mtr_number)
GROUP BY ALL
HAVING differing > 0
