SELECT pulled_at, aircraft_code, name_airport, dest_airport_name, distance
FROM routed
WHERE continent IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pulled_at
    ORDER BY round(distance, 6) DESC NULLS LAST, aircraft_code NULLS FIRST,
             name_airport NULLS FIRST, dest_airport_name NULLS FIRST) = 1
