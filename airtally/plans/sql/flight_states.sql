SELECT flight_id, min(pulled_at) OVER (PARTITION BY flight_id) AS first_seen,
       pulled_at AS last_seen, landed_at, airline_icao, origin_airport_iata,
       destination_airport_iata, aircraft_code, latitude, longitude, altitude, on_ground
FROM feed
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY pulled_at DESC, landed_at DESC) = 1
