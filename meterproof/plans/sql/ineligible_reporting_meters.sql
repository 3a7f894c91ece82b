WITH senders AS (
    SELECT mtr_number, count(*) FILTER (upstream) AS hes_rows, count(*) FILTER (NOT upstream) AS mdm_rows
    FROM (SELECT mtr_number, true AS upstream FROM hes UNION ALL SELECT mtr_number, false FROM mdm)
    ANTI JOIN active USING (mtr_number)
    WHERE mtr_number IS NOT NULL
    GROUP BY ALL
),
entries AS (
    SELECT mtr_number, count(*) FILTER (record_status = 1) AS live,
           count(mtr_installed_date) FILTER (record_status = 1) AS installed
    FROM meter_master GROUP BY ALL
),
spellings AS (
    SELECT mtr_number,
           translate(trim(mtr_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM (SELECT mtr_number FROM senders UNION SELECT mtr_number FROM active)
),
meant AS (
    SELECT spelling, min(mtr_number) AS probable_meter
    FROM active JOIN spellings USING (mtr_number) GROUP BY spelling HAVING count(*) = 1
)
SELECT mtr_number,
       CASE WHEN live IS NULL THEN 'unregistered' WHEN live = 0 THEN 'not_live'
            WHEN installed = 0 THEN 'not_installed' ELSE 'other_type' END AS reason,
       hes_rows, mdm_rows, probable_meter
FROM senders JOIN spellings USING (mtr_number) LEFT JOIN entries USING (mtr_number) LEFT JOIN meant USING (spelling)
