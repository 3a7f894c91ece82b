WITH runs AS (
    SELECT *, read_date + to_hours(24 + wait_hours) AS moment
    FROM (SELECT read_date, unnest([0, 6, 12, 24, 48, 72]) AS wait_hours FROM run_days)
),
flagged_then AS (
    SELECT DISTINCT read_date, wait_hours, mtr_number
    FROM hes JOIN runs USING (read_date) JOIN active USING (mtr_number)
    WHERE ok AND received_at < moment
    INTERSECT
    SELECT read_date, wait_hours, mtr_number
    FROM mdm JOIN runs USING (read_date) WHERE loaded_at < moment
    GROUP BY read_date, wait_hours, mtr_number
    HAVING count(DISTINCT lp_time) < 96 AND count(DISTINCT lp_time) <> 48
),
flagged_in_the_end AS (
    SELECT read_date, wait_hours, mtr_number FROM meter_days JOIN runs USING (read_date) WHERE flagged
),
flags AS (
    SELECT read_date, wait_hours, t.mtr_number IS NOT NULL AS early, e.mtr_number IS NOT NULL AS lasting
    FROM flagged_then t FULL JOIN flagged_in_the_end e USING (read_date, wait_hours, mtr_number)
)
SELECT read_date, wait_hours,
       count(*) FILTER (early) AS flagged,
       count(*) FILTER (early AND NOT lasting) AS cleared_later,
       count(*) FILTER (lasting AND NOT early) AS flagged_later
FROM runs LEFT JOIN flags USING (read_date, wait_hours)
GROUP BY ALL
