WITH RECURSIVE busiest AS (
    SELECT origin_airport_iata AS hub FROM whole_flights GROUP BY hub
    ORDER BY count(*) DESC, hub LIMIT 1
), journeys (iata, hub, arrival) AS (
    SELECT destination_airport_iata, hub, last_seen
    FROM whole_flights JOIN busiest ON origin_airport_iata = hub
    UNION
    SELECT destination_airport_iata, hub, last_seen
    FROM journeys
    JOIN whole_flights ON origin_airport_iata = iata AND first_seen >= arrival + INTERVAL 45 MINUTE
)
SELECT iata, hub, min(arrival) AS earliest_arrival FROM journeys WHERE iata <> hub GROUP BY ALL
