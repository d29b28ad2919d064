SELECT flight_id, arg_max(airline_icao, pulled_at) FILTER (is_clean) AS airline_icao,
       min(pulled_at) AS parked_since, max(pulled_at) AS last_seen, count(*) AS snapshots,
       (epoch_us(last_seen) - epoch_us(parked_since)) / 3600e6 AS parked_hours
FROM (
    SELECT *, 'N/A' NOT IN (origin_airport_iata, destination_airport_iata, airline_icao) AS is_clean,
           count(*) FILTER (on_ground = 0) OVER (PARTITION BY flight_id ORDER BY pulled_at) AS stay
    FROM sightings)
WHERE on_ground = 1
GROUP BY flight_id, stay
HAVING parked_hours >= 6 AND bool_or(is_clean)
