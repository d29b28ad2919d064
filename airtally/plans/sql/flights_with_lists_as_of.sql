WITH dated AS (
    SELECT f.*,
           (SELECT max(pulled_at) FROM airport_lists p WHERE p.pulled_at <= f.pulled_at)
               AS airports_pulled_at,
           (SELECT max(pulled_at) FROM airline_lists p WHERE p.pulled_at <= f.pulled_at)
               AS airlines_pulled_at
    FROM clean f
), listed AS (
    SELECT * FROM airport_lists WHERE icao <> 'N/A'
)
SELECT flight_id, f.pulled_at, airline_icao, origin_airport_iata, destination_airport_iata,
       airports_pulled_at, airlines_pulled_at,
       o.name AS name_airport, d.name AS dest_airport_name, a.name AS airline_name
FROM dated f
LEFT JOIN listed o ON o.pulled_at = airports_pulled_at AND o.iata = origin_airport_iata
LEFT JOIN listed d ON d.pulled_at = airports_pulled_at AND d.iata = destination_airport_iata
LEFT JOIN airline_lists a ON a.pulled_at = airlines_pulled_at AND a.icao = airline_icao
