SELECT file_id, line_no, verdict, cells[1] AS meter_number, line_time AS meter_time,
       try_cast(cells[3] AS INT) AS energy_wh,
       nullif(cells[4], '') AS status, nullif(cells[5], '') AS status_message
FROM judged_lines WHERE verdict = 'loaded'
UNION ALL
SELECT file_id, line_no, verdict, NULL, NULL, NULL, NULL, NULL FROM judged_lines WHERE verdict <> 'loaded'
