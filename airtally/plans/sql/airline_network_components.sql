WITH RECURSIVE links AS (
    SELECT airline_icao, origin_airport_iata AS source, destination_airport_iata AS target
    FROM clean
    UNION
    SELECT airline_icao, destination_airport_iata, origin_airport_iata FROM clean
), reach (airline_icao, iata, other) AS (
    SELECT airline_icao, source, source FROM links
    UNION
    SELECT r.airline_icao, r.iata, l.target
    FROM reach r JOIN links l ON l.airline_icao = r.airline_icao AND l.source = r.other
)
SELECT airline_icao, iata, min(other) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
