WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([mtr_number, replaces_mtr_number]) AS one, unnest([replaces_mtr_number, mtr_number]) AS another
    FROM meter_master WHERE mtr_number <> replaces_mtr_number
),
reachable AS (
    SELECT one AS mtr_number, one AS reached FROM links
    UNION
    SELECT mtr_number, another FROM reachable JOIN links ON one = reached
),
sites AS (
    SELECT mtr_number, min(reached) AS site FROM reachable GROUP BY ALL
),
pooled AS (
    SELECT read_date, site, count(DISTINCT lp_time) AS site_cnt FROM mdm JOIN sites USING (mtr_number) GROUP BY ALL
)
SELECT read_date, mtr_number, site, blp_cnt, site_cnt, site_cnt = 48 OR site_cnt >= 96 AS explained
FROM meter_days JOIN sites USING (mtr_number) JOIN pooled USING (read_date, site)
WHERE flagged
