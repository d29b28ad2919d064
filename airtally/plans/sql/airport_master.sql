SELECT iata, name, icao, latitude, longitude, country, altitude,
       min(pulled_at) OVER (PARTITION BY iata) AS first_seen, pulled_at AS last_seen,
       pulled_at = (SELECT max(pulled_at) FROM airport_lists) AS active
FROM airport_lists
WHERE iata <> 'N/A' AND icao <> 'N/A'
QUALIFY row_number() OVER (
    PARTITION BY iata
    ORDER BY pulled_at DESC, icao, name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
             country NULLS FIRST, altitude NULLS FIRST) = 1
