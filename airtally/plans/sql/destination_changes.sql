SELECT flight_id, pulled_at, lag(pulled_at) OVER w AS previous_pulled_at,
       lag(destination_airport_iata) OVER w AS old_destination,
       destination_airport_iata AS new_destination
FROM sightings
WHERE destination_airport_iata <> 'N/A'
WINDOW w AS (PARTITION BY flight_id ORDER BY pulled_at)
QUALIFY old_destination <> new_destination
