SELECT pulled_at, 1 AS question, NULL::VARCHAR AS scope, 1 AS rank, name, icao AS code,
       NULL::VARCHAR AS dest_airport_name, active_flights::DOUBLE AS value
FROM ${top_airline}
UNION ALL
SELECT pulled_at, 2, continent, 1, airline_name, NULL, NULL, num_regional_flights
FROM ${regional_leader}
UNION ALL
SELECT pulled_at, 3, NULL, 1, name_airport, aircraft_code, dest_airport_name, distance
FROM ${longest_route}
UNION ALL
SELECT pulled_at, 4, continent, 1, NULL, NULL, NULL, avg_distance
FROM ${average_distance}
UNION ALL
SELECT pulled_at, 5, NULL, 1, airline_name, NULL, NULL, active_flights_count
FROM ${top_airline_name}
UNION ALL
SELECT pulled_at, 6, country, rank, NULL, aircraft_code, NULL, num_active_flights
FROM ${top_models}
