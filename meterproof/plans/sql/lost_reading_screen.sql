SELECT read_date, mtr_number, count(*) AS lost_found FROM transfers WHERE first_loaded_at IS NULL GROUP BY ALL
