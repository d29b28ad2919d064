SELECT flight_id, pulled_at, airline_icao, aircraft_code, origin_airport_iata,
       destination_airport_iata, name_airport, dest_airport_name, continent, distance
FROM routed
WHERE continent IS NOT NULL
