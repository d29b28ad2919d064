WITH flown AS (
    SELECT *, least(origin_airport_iata, destination_airport_iata) AS airport_a,
           greatest(origin_airport_iata, destination_airport_iata) AS airport_b
    FROM clean
    WHERE origin_airport_iata <> destination_airport_iata
), leaders AS (
    SELECT situationdate, airport_a, airport_b, airline_icao AS top_airline_icao
    FROM flown
    GROUP BY situationdate, airport_a, airport_b, airline_icao
    QUALIFY row_number() OVER (PARTITION BY situationdate, airport_a, airport_b
                               ORDER BY count(DISTINCT flight_id) DESC, airline_icao) = 1
)
SELECT situationdate,
       row_number() OVER (
           PARTITION BY situationdate
           ORDER BY count(DISTINCT flight_id) DESC, airport_a, airport_b)::INT AS rank,
       airport_a, airport_b, count(DISTINCT flight_id) AS flights,
       count(DISTINCT airline_icao) AS airlines, top_airline_icao
FROM flown JOIN leaders USING (situationdate, airport_a, airport_b)
GROUP BY situationdate, airport_a, airport_b, top_airline_icao
QUALIFY rank <= 20
