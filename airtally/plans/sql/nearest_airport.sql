SELECT flight_id, pulled_at, nearest.iata, nearest.distance_km,
       coalesce(nearest.iata IN (origin_airport_iata, destination_airport_iata), false) AS on_route
FROM (SELECT * FROM sightings WHERE on_ground = 1 AND has_position) s
LEFT JOIN LATERAL (
    SELECT a.iata,
           2 * 6373 * asin(sqrt(least(1, sin((a.lat - s.lat) / 2) ^ 2
               + cos(s.lat) * cos(a.lat) * sin((a.lon - s.lon) / 2) ^ 2))) AS distance_km
    FROM resolved_airports a
    WHERE a.iata <> 'N/A' AND a.icao <> 'N/A' AND abs(a.north) <= 90 AND abs(a.east) <= 180
    ORDER BY round(distance_km, 6), a.iata
    LIMIT 1
) nearest ON true
