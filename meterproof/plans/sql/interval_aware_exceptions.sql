WITH filled AS (
    SELECT read_date, mtr_number, count(DISTINCT slot_start) AS slots
    FROM slotted_mdm WHERE slot_start::DATE = read_date GROUP BY ALL
)
SELECT read_date, mtr_number, blp_cnt, quota::BIGINT AS expected_slots, coalesce(slots, 0) AS filled_slots,
       CASE WHEN filled_slots < quota AND NOT flagged THEN 'missed'
            WHEN filled_slots = quota AND flagged THEN 'false_alarm' END AS verdict
FROM meter_days LEFT JOIN filled USING (read_date, mtr_number)
WHERE hes_cnt IS NOT NULL AND blp_cnt IS NOT NULL AND verdict IS NOT NULL
