SELECT name AS name_airport, iata, icao, latitude, longitude, country, altitude, continent
FROM usable_airports
