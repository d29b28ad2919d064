SELECT date_trunc('hour', pulled_at) AS hour_start, continent, airline_name,
       count(*) AS regional_rows
FROM operated
WHERE continent = dest_continent AND landed_at <= pulled_at + INTERVAL 2 HOUR
GROUP BY ALL
