SELECT mtr_number, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY mtr_number ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT mtr_number, received_at FROM hes JOIN active USING (mtr_number) WHERE ok)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM hes)) > silent_from + INTERVAL 18 HOUR
