SELECT pulled_at, country AS airline_country, aircraft_code, count(*) AS num_active_flights,
       row_number() OVER (
           PARTITION BY pulled_at, country
           ORDER BY count(*) DESC, aircraft_code NULLS FIRST)::INT AS rank
FROM clean LEFT JOIN airline_homes ON icao = airline_icao
GROUP BY pulled_at, country, aircraft_code
QUALIFY rank <= 3
