WITH moves AS (
    SELECT read_date, flagged IS TRUE AS today, yesterday IS TRUE AS before,
           hes_cnt IS NOT NULL AND blp_cnt IS NOT NULL AS counted
    FROM meter_days
    FULL JOIN (SELECT read_date + 1 AS read_date, mtr_number, flagged AS yesterday FROM meter_days)
         USING (read_date, mtr_number)
)
SELECT read_date, count(*) FILTER (today AND NOT before) AS newly_flagged,
       count(*) FILTER (today AND before) AS still_flagged,
       count(*) FILTER (before AND NOT today AND counted) AS recovered,
       count(*) FILTER (before AND NOT today AND NOT counted) AS vanished
FROM run_days LEFT JOIN moves USING (read_date)
GROUP BY ALL
