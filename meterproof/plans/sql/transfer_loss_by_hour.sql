SELECT *, median(loss_share) OVER (PARTITION BY hes_vendor_id) AS usual_share
FROM (
    SELECT hes_vendor_id, date_trunc('hour', meter_time) AS hour_start, count(*) AS readings,
           count(*) - count(first_loaded_at) AS lost, lost / count(*) AS loss_share
    FROM transfers
    GROUP BY hes_vendor_id, hour_start
)
