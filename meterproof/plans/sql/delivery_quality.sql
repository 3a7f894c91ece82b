WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, file_id) AS copy_no FROM hes_files
),
line_counts AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (verdict <> 'loaded') AS unreadable
    FROM judged_lines GROUP BY ALL
)
SELECT received_at::DATE AS received_on, hes_vendor_id,
       count(*) AS files,
       count(*) FILTER (coalesce(body, '') = '') AS empty_files,
       count(*) FILTER (body <> '' AND copy_no > 1) AS repeated_files,
       coalesce(sum(lines), 0)::BIGINT AS lines,
       coalesce(sum(unreadable), 0)::BIGINT AS unreadable_lines
FROM files LEFT JOIN line_counts USING (file_id)
GROUP BY ALL
