SELECT mtr_number, count(*) AS row_count, count(DISTINCT entry) AS versions,
       count(mtr_installed_date) FILTER (record_status = 1 AND mtr_entry_type = 'smart') AS active_rows,
       active_rows > 0 AND active_rows < row_count AS eligibility_split
FROM meter_master AS entry
WHERE mtr_number IS NOT NULL
GROUP BY mtr_number
HAVING count(*) >= 2
