WITH lags AS (
    SELECT read_date, hes_vendor_id, count(*) AS n,
           list_sort(list((epoch_us(first_loaded_at) - epoch_us(first_received_at)) / 1e6)) AS ascending
    FROM transfers WHERE first_loaded_at IS NOT NULL GROUP BY ALL
)
SELECT read_date, hes_vendor_id, n AS readings, ascending[(50 * n + 99) // 100] AS p50_seconds,
       ascending[(95 * n + 99) // 100] AS p95_seconds, ascending[(99 * n + 99) // 100] AS p99_seconds,
       ascending[n] AS max_seconds
FROM lags
