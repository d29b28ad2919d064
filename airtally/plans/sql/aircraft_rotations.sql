SELECT flight_id, icao_24bit, (row_number() OVER w)::INT AS leg, first_seen, last_seen,
       lag(flight_id) OVER w AS previous_flight_id,
       (epoch_us(first_seen) - epoch_us(lag(last_seen) OVER w)) / 60e6 AS gap_minutes,
       origin_airport_iata = lag(destination_airport_iata) OVER w AS connects
FROM whole_flights
WHERE regexp_full_match(icao_24bit, '[0-9A-F]{6}')
WINDOW w AS (PARTITION BY icao_24bit ORDER BY first_seen, flight_id)
