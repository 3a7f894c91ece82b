WITH quarters AS (
    SELECT DISTINCT mtr_number, time_bucket(INTERVAL 15 MINUTE, lp_time) AS quarter_start FROM mdm
)
SELECT own.quarter_start::DATE AS read_date, link.mtr_number, link.replaces_mtr_number, count(*) AS quarter_hours
FROM (SELECT DISTINCT mtr_number, replaces_mtr_number FROM meter_master) link
JOIN quarters own ON own.mtr_number = link.mtr_number
JOIN quarters other ON other.mtr_number = link.replaces_mtr_number AND other.quarter_start = own.quarter_start
WHERE link.mtr_number <> link.replaces_mtr_number
GROUP BY ALL
