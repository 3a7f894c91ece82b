-- The terms that the other statements build on.
WITH run_days AS (
    SELECT day::DATE AS read_date
    FROM generate_series(DATE '2026-05-17', DATE '2026-05-24', INTERVAL 1 DAY) AS days(day)
),
active AS (
    SELECT mtr_number,
           min(hes_vendor_id) AS hes_vendor_id,
           min(interval_minutes) AS declared_minutes,
           min(mtr_installed_date) AS installed_on,
           CASE WHEN bool_or(interval_minutes = 15) THEN 15 ELSE 30 END AS slot_minutes,
           CASE WHEN bool_or(interval_minutes = 15) THEN 96 ELSE 48 END AS quota
    FROM meter_master
    WHERE record_status = 1 AND mtr_installed_date IS NOT NULL AND mtr_entry_type = 'smart'
      AND mtr_number IS NOT NULL
    GROUP BY mtr_number
),
hes AS (
    SELECT *, meter_number AS mtr_number, meter_time::DATE AS read_date,
           coalesce(status = 'Success' AND status_message = 'Successfully Completed', false) AS ok
    FROM hes_readings
),
mdm AS (
    SELECT *,
           CASE WHEN regexp_full_match(lp_date, '[0-9]{8}') AND lp_date >= '0001'
                THEN try_strptime(lp_date, '%Y%m%d')::DATE END AS read_date
    FROM mdm_readings
),
readings AS (
    SELECT mtr_number, hes_vendor_id, read_date, meter_time, min(received_at) AS first_received_at
    FROM hes JOIN active USING (mtr_number)
    WHERE ok AND meter_time IS NOT NULL
    GROUP BY ALL
),
intervals AS (
    SELECT mtr_number, lp_time, min(loaded_at) AS first_loaded_at
    FROM mdm JOIN active USING (mtr_number)
    WHERE lp_time IS NOT NULL
    GROUP BY ALL
),
transfers AS (
    SELECT r.*, i.first_loaded_at
    FROM readings r LEFT JOIN intervals i ON i.mtr_number = r.mtr_number AND i.lp_time = r.meter_time
),
hes_counts AS (
    SELECT read_date, mtr_number, count(DISTINCT meter_time) AS hes_cnt
    FROM hes WHERE ok AND read_date IS NOT NULL GROUP BY ALL
),
mdm_counts AS (
    SELECT read_date, mtr_number, count(DISTINCT lp_time) AS blp_cnt, bool_or(lp_time IS NULL) AS has_null_time
    FROM mdm WHERE read_date IS NOT NULL GROUP BY ALL
),
any_meter_days AS (
    SELECT read_date, mtr_number, hes_cnt, blp_cnt, has_null_time,
           coalesce(hes_cnt IS NOT NULL AND blp_cnt < 96 AND blp_cnt <> 48, false) AS flagged
    FROM hes_counts FULL JOIN mdm_counts USING (read_date, mtr_number)
),
meter_days AS (
    SELECT *,
           CASE WHEN flagged THEN row_number() OVER (PARTITION BY read_date, flagged ORDER BY mtr_number) END AS rn
    FROM any_meter_days JOIN active USING (mtr_number)
),
run_meter_days AS (
    SELECT * FROM meter_days JOIN run_days USING (read_date)
),
slot_rows AS (
    SELECT read_date, 'day' || day(read_date) || '_hes_blp' AS slot_table, mtr_number, hes_cnt AS figure
    FROM meter_days WHERE hes_cnt IS NOT NULL
    UNION ALL
    SELECT read_date, 'day' || day(read_date) || '_mdm_blp', mtr_number, blp_cnt
    FROM meter_days WHERE blp_cnt IS NOT NULL
    UNION ALL
    SELECT read_date, 'blp_day' || day(read_date), mtr_number, rn FROM meter_days WHERE flagged
),
run_slots AS (
    SELECT mtr_number, hes_vendor_id, slot_minutes, read_date,
           read_date + to_minutes(slot_minutes * unnest(range(quota))) AS slot_start
    FROM (SELECT *, unnest((SELECT list(read_date) FROM run_days)) AS read_date FROM active)
),
hes_slots AS (
    SELECT mtr_number, time_bucket(to_minutes(slot_minutes), meter_time) AS slot_start, bool_or(ok) AS ok
    FROM hes JOIN active USING (mtr_number) GROUP BY ALL
),
slotted_mdm AS (
    SELECT *, time_bucket(to_minutes(slot_minutes), lp_time) AS slot_start
    FROM mdm JOIN active USING (mtr_number) WHERE lp_time IS NOT NULL
),
slot_values AS (
    SELECT mtr_number, slot_minutes, slot_start, first(energy_wh ORDER BY loaded_at DESC, energy_wh DESC) AS energy_wh
    FROM slotted_mdm WHERE energy_wh BETWEEN 0 AND 100000 GROUP BY ALL
),
registers AS (
    SELECT mtr_number, read_time::DATE AS read_date,
           first(register_wh ORDER BY received_at DESC, register_wh DESC) AS register_wh
    FROM register_readings WHERE register_wh BETWEEN 0 AND 1000000000000 AND read_time = read_time::DATE GROUP BY ALL
),
valid_changes AS (
    SELECT DISTINCT *,
           coalesce(change_type = 'upsert' AND record_status = 1 AND mtr_installed_date IS NOT NULL
                    AND mtr_entry_type = 'smart', false) AS activates
    FROM meter_changes WHERE mtr_number IS NOT NULL AND change_type IN ('upsert', 'delete')
),
merged_registry AS (
    SELECT mtr_number, record_status, mtr_installed_date, mtr_entry_type, change_id
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY mtr_number ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'upsert'
    UNION
    SELECT mtr_number, record_status, mtr_installed_date, mtr_entry_type, NULL
    FROM meter_master ANTI JOIN valid_changes USING (mtr_number) WHERE mtr_number IS NOT NULL
),
file_lines AS (
    SELECT file_id, received_at, line_no, cells,
           CASE WHEN regexp_full_match(cells[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND cells[2] >= '0001'
                THEN try_strptime(cells[2], '%Y-%m-%d %H:%M:%S') END AS line_time
    FROM (
        SELECT *, string_split(line, ',') AS cells
        FROM (
            SELECT file_id, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM hes_files)
        )
        WHERE line NOT IN ('', 'meter_number,meter_time,energy_wh,status,status_message')
    )
),
judged_lines AS (
    SELECT *,
           CASE WHEN len(cells) <> 5 THEN 'field_count'
                WHEN cells[1] = '' THEN 'no_meter'
                WHEN line_time IS NULL THEN 'bad_time'
                WHEN cells[3] <> '' AND NOT (regexp_full_match(cells[3], '-?[0-9]+')
                                             AND try_cast(cells[3] AS INT) IS NOT NULL) THEN 'bad_energy'
                ELSE 'loaded' END AS verdict
    FROM file_lines
),
delivered_readings AS (
    SELECT cells[1] AS meter_number, line_time AS meter_time, min(received_at) AS first_received_at
    FROM file_lines
    WHERE len(cells) = 5 AND cells[1] <> '' AND line_time IS NOT NULL
      AND cells[4] = 'Success' AND cells[5] = 'Successfully Completed'
    GROUP BY ALL
)
