WITH settled AS (
    SELECT flight_id,
           list(DISTINCT origin_airport_iata) FILTER (origin_airport_iata <> 'N/A') AS origins,
           list(DISTINCT destination_airport_iata) FILTER (destination_airport_iata <> 'N/A')
               AS destinations,
           list(DISTINCT airline_icao) FILTER (airline_icao <> 'N/A') AS operators
    FROM feed
    GROUP BY flight_id
), filled AS (
    SELECT flight_id, pulled_at,
           coalesce(nullif(s.origin_airport_iata, 'N/A'), if(len(origins) = 1, origins[1], NULL))
               AS origin_airport_iata,
           coalesce(nullif(s.destination_airport_iata, 'N/A'),
                    if(len(destinations) = 1, destinations[1], NULL)) AS destination_airport_iata,
           coalesce(nullif(s.airline_icao, 'N/A'), if(len(operators) = 1, operators[1], NULL))
               AS airline_icao
    FROM sightings s JOIN settled USING (flight_id)
    WHERE ('N/A' NOT IN (s.origin_airport_iata, s.destination_airport_iata, s.airline_icao))
          IS NOT TRUE
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
