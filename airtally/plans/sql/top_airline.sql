SELECT pulled_at, name, icao, active_flights
FROM ${airline_counts} LEFT JOIN airlines ON icao = airline_icao
QUALIFY row_number() OVER (
    PARTITION BY pulled_at ORDER BY active_flights DESC, airline_icao, name NULLS FIRST) = 1
