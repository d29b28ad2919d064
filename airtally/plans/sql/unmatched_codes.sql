WITH unmatched AS (
    SELECT 'origin' AS role, origin_airport_iata AS code, flight_id
    FROM clean ANTI JOIN usable_airports ON iata = origin_airport_iata
    UNION ALL
    SELECT 'destination', destination_airport_iata, flight_id
    FROM clean ANTI JOIN usable_airports ON iata = destination_airport_iata
    UNION ALL
    SELECT 'airline', airline_icao, flight_id FROM clean ANTI JOIN airlines ON icao = airline_icao
)
SELECT role, code,
       CASE WHEN role = 'airline' OR NOT EXISTS (FROM airports WHERE iata = code) THEN 'not_listed'
            WHEN NOT EXISTS (FROM airports WHERE iata = code AND icao <> 'N/A') THEN 'no_icao'
            ELSE 'no_continent' END AS reason,
       count(*) AS row_count, count(DISTINCT flight_id) AS flights
FROM unmatched
GROUP BY role, code
