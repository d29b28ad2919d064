WITH delays AS (
    SELECT situationdate,
           ((epoch_us(landed_at) - epoch_us(pulled_at)) // 1000000)::DOUBLE AS seconds
    FROM stamped
)
SELECT situationdate, count(*) AS row_count, quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds, quantile_cont(seconds, 0.99) AS p99_seconds,
       max(seconds) AS max_seconds
FROM delays
GROUP BY ALL
