SELECT flight_id, pulled_at, airline_icao, aircraft_code, origin_airport_iata,
       destination_airport_iata, continent
FROM routed
WHERE continent = dest_continent
