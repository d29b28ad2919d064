SELECT flight_id, pulled_at, lag(pulled_at) OVER w AS previous_pulled_at,
       2 * 6373 * asin(sqrt(least(1, sin((lat - lag(lat) OVER w) / 2) ^ 2
           + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ^ 2)))
           AS distance_km,
       distance_km / ((epoch_us(reported_at) - epoch_us(lag(reported_at) OVER w)) / 3600e6)
           AS speed_kmh
FROM sightings
WHERE has_position AND reported_at IS NOT NULL
WINDOW w AS (PARTITION BY flight_id ORDER BY pulled_at)
QUALIFY reported_at > lag(reported_at) OVER w AND speed_kmh > 1500
