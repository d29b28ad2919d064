SELECT aircraft_code, count(*) AS row_count, quantile_cont(distance, 0.1) AS p10_km,
       quantile_cont(distance, 0.5) AS median_km, quantile_cont(distance, 0.9) AS p90_km,
       max(distance) AS max_km
FROM routed
WHERE distance IS NOT NULL
GROUP BY ALL
