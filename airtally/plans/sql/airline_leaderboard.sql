SELECT pulled_at,
       row_number() OVER (
           PARTITION BY pulled_at ORDER BY active_flights DESC, airline_icao)::INT AS rank,
       airline_icao, (SELECT min(name) FROM airlines WHERE icao = airline_icao) AS airline_name,
       active_flights
FROM ${airline_counts}
QUALIFY rank <= 3
