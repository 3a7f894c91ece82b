SELECT read_date, mtr_number, blp_cnt, row_number() OVER (PARTITION BY read_date ORDER BY mtr_number) AS rn
FROM any_meter_days d JOIN run_days USING (read_date)
WHERE flagged AND coalesce(
    (SELECT activates FROM valid_changes c WHERE c.mtr_number = d.mtr_number AND c.changed_at <= d.read_date
     ORDER BY changed_at DESC, change_id DESC LIMIT 1),
    mtr_number IN (SELECT mtr_number FROM active)
)
