SELECT pulled_at, name AS airline_name, count(*) AS active_flights_count
FROM clean LEFT JOIN airlines ON icao = airline_icao
GROUP BY ALL
