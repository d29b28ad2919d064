WITH RECURSIVE links AS (
    SELECT DISTINCT airline_icao, origin_airport_iata AS source, destination_airport_iata AS target
    FROM clean
), hubs AS (
    SELECT airline_icao, origin_airport_iata AS hub
    FROM clean
    GROUP BY airline_icao, hub
    QUALIFY row_number() OVER (
        PARTITION BY airline_icao ORDER BY count(DISTINCT flight_id) DESC, hub) = 1
), reached (airline_icao, iata, legs) USING KEY (airline_icao, iata) AS (
    SELECT airline_icao, hub, 0 FROM hubs
    UNION ALL
    SELECT DISTINCT l.airline_icao, l.target, r.legs + 1
    FROM reached r
    JOIN links l ON l.airline_icao = r.airline_icao AND l.source = r.iata
    ANTI JOIN recurring.reached k ON k.airline_icao = l.airline_icao AND k.iata = l.target
)
SELECT airline_icao, iata, hub, legs
FROM (SELECT DISTINCT airline_icao, unnest([source, target]) AS iata FROM links)
JOIN hubs USING (airline_icao)
LEFT JOIN reached USING (airline_icao, iata)
