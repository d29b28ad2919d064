WITH movements AS (
    SELECT origin_airport_iata AS iata, first_seen AS moment, true AS departs FROM whole_flights
    UNION ALL
    SELECT destination_airport_iata, last_seen, false FROM whole_flights
)
SELECT iata, strftime(moment, '%Y-%m-%d') AS situationdate, count(*) FILTER (departs) AS departures,
       count(*) FILTER (NOT departs) AS arrivals, arrivals - departures AS balance
FROM movements
GROUP BY iata, situationdate
