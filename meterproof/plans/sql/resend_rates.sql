WITH copies AS (
    SELECT source_system, mtr_number, meter_time, count(*) AS times, count(DISTINCT energy_wh) AS energies
    FROM (SELECT 'hes' AS source_system, mtr_number, meter_time, energy_wh FROM hes WHERE ok
          UNION ALL SELECT 'mdm', mtr_number, lp_time, energy_wh FROM mdm)
    WHERE meter_time IS NOT NULL
    GROUP BY ALL
)
SELECT source_system, hes_vendor_id, meter_time::DATE AS read_date, sum(times)::BIGINT AS row_count,
       count(*) AS readings, count(*) FILTER (times > 1) AS repeated, count(*) FILTER (energies > 1) AS conflicting
FROM copies JOIN active USING (mtr_number)
GROUP BY ALL
