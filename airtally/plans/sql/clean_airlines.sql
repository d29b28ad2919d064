SELECT name, code, icao FROM airlines WHERE icao <> 'N/A'
