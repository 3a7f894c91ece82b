WITH RECURSIVE silences AS (
    SELECT mtr_number, meter_time AS earlier, lead(meter_time) OVER (PARTITION BY mtr_number ORDER BY meter_time) AS later
    FROM readings
    QUALIFY later BETWEEN earlier + INTERVAL 2 HOUR AND earlier + INTERVAL 24 HOUR
),
links AS (
    SELECT a.mtr_number AS one, b.mtr_number AS another
    FROM silences a JOIN silences b USING (earlier, later)
    WHERE a.mtr_number <> b.mtr_number
    GROUP BY one, another
    HAVING count(*) >= 2
),
reachable AS (
    SELECT one AS mtr_number, one AS reached FROM links
    UNION
    SELECT mtr_number, another FROM reachable JOIN links ON one = reached
)
SELECT mtr_number, min(reached) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL
