WITH located AS MATERIALIZED (
    SELECT *, radians(latitude) AS own_lat, radians(longitude) AS own_lon
    FROM routed
    WHERE distance IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT flight_id, pulled_at, origin_airport_iata, destination_airport_iata,
       2 * 6373 * asin(sqrt(least(1, sin((lat - own_lat) / 2) ^ 2
           + cos(own_lat) * cos(lat) * sin((lon - own_lon) / 2) ^ 2))) AS from_origin_km,
       2 * 6373 * asin(sqrt(least(1, sin((dest_lat - own_lat) / 2) ^ 2
           + cos(own_lat) * cos(dest_lat) * sin((dest_lon - own_lon) / 2) ^ 2)))
           AS to_destination_km,
       from_origin_km / nullif(from_origin_km + to_destination_km, 0) AS progress
FROM located
