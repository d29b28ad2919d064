SELECT name, iata, icao, latitude, longitude, country, altitude, continent FROM resolved_airports
