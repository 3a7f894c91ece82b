SELECT hes_vendor_id, status,
       regexp_replace(string_split(status_message, chr(10))[1], '[0-9]+', '#', 'g') AS message_pattern,
       count(*) AS row_count, count(DISTINCT mtr_number) AS meters,
       count(*) / sum(count(*)) OVER (PARTITION BY hes_vendor_id) AS share
FROM hes JOIN active USING (mtr_number)
WHERE NOT ok
GROUP BY hes_vendor_id, status, message_pattern
