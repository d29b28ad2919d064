SELECT flight_id, pulled_at, airline_icao, aircraft_code, origin_airport_iata,
       destination_airport_iata, name_airport, country, continent,
       dest_airport_name, dest_country, dest_continent, airline_name
FROM operated
