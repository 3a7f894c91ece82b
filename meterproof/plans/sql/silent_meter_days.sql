WITH seen AS (
    SELECT mtr_number, read_date FROM hes UNION SELECT mtr_number, read_date FROM mdm
),
silent AS (
    SELECT mtr_number, read_date FROM active JOIN run_days ON read_date >= installed_on
    EXCEPT SELECT mtr_number, read_date FROM seen
)
SELECT silent.read_date, silent.mtr_number, max(seen.read_date) AS last_seen_on
FROM silent LEFT JOIN seen ON seen.mtr_number = silent.mtr_number AND seen.read_date < silent.read_date
GROUP BY ALL
